-- uses: cell_values, current_pages
WITH main AS (
    SELECT url, cell_values.*
    FROM current_pages JOIN cell_values USING (capture_id)
    WHERE table_idx = MAP {'members': 1, 'figures': 1, 'ratings': 8, 'company': 9}[kind]
)
SELECT url, row_idx, col_idx, header, cleaned AS cell_value
FROM (SELECT DISTINCT url, row_idx FROM main WHERE NOT is_header)
JOIN (SELECT url, col_idx, text AS header FROM main WHERE names_column) USING (url)
LEFT JOIN main USING (url, row_idx, col_idx)
