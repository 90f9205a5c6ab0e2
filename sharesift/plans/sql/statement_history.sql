-- uses: current_pages, period_rows
SELECT ticker, period_rows.* EXCLUDE capture_id
FROM share_universe
JOIN current_pages ON kind = 'company' AND page_key = ticker
JOIN period_rows USING (capture_id)
