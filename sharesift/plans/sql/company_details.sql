-- uses: current_pages, detail_rows
SELECT ticker, detail_rows.* EXCLUDE capture_id
FROM share_universe
JOIN current_pages ON kind = 'company' AND page_key = ticker
JOIN detail_rows USING (capture_id)
