-- uses: latest_snapshot, latest_statement
SELECT ticker, * EXCLUDE ticker FROM latest_snapshot JOIN latest_statement USING (ticker)
