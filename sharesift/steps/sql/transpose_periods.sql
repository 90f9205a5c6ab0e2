-- uses: statement_history
FROM statement_history
