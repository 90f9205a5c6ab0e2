-- uses: current_pages, cell_values
SELECT ticker, row_idx, block, max(shown) FILTER (col_idx = label_column) AS label,
       max(shown) FILTER (col_idx = label_column + 1) AS text
FROM share_universe
JOIN current_pages ON kind = 'company' AND page_key = ticker
JOIN cell_values USING (capture_id)
JOIN (VALUES (3, 'left', 0), (3, 'right', 2)) blocks(table_idx, block, label_column) USING (table_idx)
WHERE NOT is_header
GROUP BY ticker, row_idx, block
