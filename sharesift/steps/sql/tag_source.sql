-- uses: current_pages, capture_checks, listed_rows
SELECT source_id, row_idx, ticker, name, index_name
FROM index_sources
JOIN current_pages ON kind = 'members' AND page_key = index_code
JOIN capture_checks USING (capture_id)
JOIN listed_rows USING (capture_id)
WHERE has_members
