-- uses: current_pages, capture_checks, cell_values, known_statement_labels
WITH per_company AS (
    SELECT label AS label_key, ticker, min(row_idx) AS top_row, arg_min(text, row_idx) AS text,
           count(*) AS times
    FROM share_universe
    JOIN current_pages ON kind = 'company' AND page_key = ticker
    JOIN capture_checks USING (capture_id)
    JOIN cell_values USING (capture_id)
    WHERE has_statements AND table_idx = 9 AND col_idx = 0 AND NOT is_header AND shown IS NOT NULL
    GROUP BY label, ticker
)
SELECT label_key, arg_min(text, ticker) AS label, min(ticker) AS first_ticker,
       row_number() OVER (ORDER BY min(ticker), arg_min(top_row, ticker)) - 1 AS column_pos,
       count(*) AS companies, count(*) FILTER (times > 1) AS repeated_in,
       label_key IN (SELECT k.label FROM known_statement_labels k) AS known
FROM per_company
GROUP BY label_key
