-- uses: keyed_captures, capture_checks, period_rows
SELECT ticker, period_pos, capture_id, fiscal_year, reporting_date, total_liabilities, cash, operating_profit
FROM (SELECT page_key AS ticker, capture_id
      FROM keyed_captures JOIN capture_checks USING (capture_id)
      WHERE is_good AND kind = 'company' AND has_statements
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1)
JOIN period_rows USING (capture_id)
