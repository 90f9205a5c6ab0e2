-- uses: cell_values, capture_checks, current_pages
-- Each column of the table on every usable current ratings page.
WITH headings AS (
    SELECT capture_id, table_idx, label AS period, min(col_idx) AS col_idx
    FROM cell_values WHERE table_idx = 8 AND names_column GROUP BY ALL
), lines AS (
    SELECT capture_id, label AS line, min(row_idx) AS row_idx
    FROM cell_values WHERE table_idx = 8 AND col_idx = 0 AND NOT is_header GROUP BY ALL
), counts AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d{1,9}') THEN text::BIGINT END AS analysts
    FROM cell_values
)
SELECT page_key AS ticker, fetched_at, period,
       max(analysts) FILTER (line = 'Buy') AS buy_count,
       max(analysts) FILTER (line = 'Overweight') AS overweight_count,
       max(analysts) FILTER (line = 'Hold') AS hold_count,
       max(analysts) FILTER (line = 'Underweight') AS underweight_count,
       max(analysts) FILTER (line = 'Sell') AS sell_count,
       max(shown) FILTER (line = 'Consensus') AS consensus
FROM current_pages
JOIN capture_checks USING (capture_id)
JOIN headings USING (capture_id)
LEFT JOIN lines USING (capture_id)
LEFT JOIN counts USING (capture_id, table_idx, row_idx, col_idx)
WHERE kind = 'ratings' AND has_ratings
GROUP BY ALL
