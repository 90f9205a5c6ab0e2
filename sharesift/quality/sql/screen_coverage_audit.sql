-- uses: latest_snapshot, latest_statement, valued_companies
SELECT ticker,
       CASE WHEN h.ticker IS NULL THEN 'no_snapshot'
            WHEN s.ticker IS NULL THEN 'no_statement'
            WHEN enterprise_value IS NULL THEN 'no_enterprise_value'
            WHEN enterprise_value = 0 THEN 'zero_enterprise_value'
            WHEN v.operating_profit IS NULL THEN 'no_profit'
            WHEN v.roce_pct IS NULL THEN 'no_roce'
            ELSE 'ranked' END AS status,
       u.ticker IS NOT NULL AS in_universe,
       ((SELECT max(snapshot_ts)::DATE FROM fundamentals_history) - h.snapshot_ts::DATE)::INT AS age_days,
       s.fiscal_year
FROM share_universe u
FULL JOIN latest_snapshot h USING (ticker)
FULL JOIN latest_statement s USING (ticker)
LEFT JOIN valued_companies v USING (ticker)
