-- uses: statement_history
WITH merged AS (
    SELECT f.*, CASE WHEN EXISTS (FROM yearly_statements s WHERE s.ticker = f.ticker
                                  AND s.reporting_date IS NOT DISTINCT FROM f.reporting_date)
                     THEN 'updated' ELSE 'inserted' END AS merge_action
    FROM statement_history f
    UNION ALL
    SELECT DISTINCT s.*, 'kept'
    FROM yearly_statements s
    ANTI JOIN statement_history f
        ON s.ticker = f.ticker AND s.reporting_date IS NOT DISTINCT FROM f.reporting_date
)
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY merge_action = 'kept', period_pos) - 1)::INT AS period_pos,
       fiscal_year, reporting_date, total_liabilities, cash, operating_profit, merge_action
FROM merged
