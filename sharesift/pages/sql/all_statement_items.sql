-- uses: current_pages, capture_checks, cell_values
WITH main AS (
    SELECT ticker, cell_values.*
    FROM share_universe
    JOIN current_pages ON kind = 'company' AND page_key = ticker
    JOIN capture_checks USING (capture_id)
    JOIN cell_values USING (capture_id)
    WHERE has_statements AND table_idx = 9
), items AS (
    SELECT ticker, min(row_idx) AS row_idx, arg_min_null(shown, row_idx) AS item
    FROM main WHERE col_idx = 0 AND NOT is_header GROUP BY ticker, label
), periods AS (
    SELECT ticker, col_idx, CASE WHEN regexp_full_match(text, '\d{4}') THEN text::INT END AS fiscal_year
    FROM main WHERE names_column AND col_idx > 0
)
SELECT ticker, col_idx - 1 AS period_pos, fiscal_year, item AS label, cleaned AS value
FROM main
JOIN items USING (ticker, row_idx)
JOIN periods USING (ticker, col_idx)
WHERE cleaned IS NOT NULL AND text <> item
