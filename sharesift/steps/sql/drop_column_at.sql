-- uses: current_pages, cell_values
SELECT index_code, row_idx, (place - (place > 6)::INT)::INT AS col_idx, cleaned AS text
FROM (
    SELECT page_key AS index_code, capture_id, table_idx, row_idx, unnest(range(max(col_idx) + 1)) AS place
    FROM current_pages
    JOIN cell_values USING (capture_id)
    WHERE kind = 'figures' AND table_idx = 1 AND NOT is_header
    GROUP BY page_key, capture_id, table_idx, row_idx
)
LEFT JOIN (SELECT *, col_idx AS place FROM cell_values) USING (capture_id, table_idx, row_idx, place)
WHERE place <> 6
