-- uses: cell_values
-- Table 1 of every capture, read as an index list.
SELECT capture_id, row_idx,
       max(shown) FILTER (heading = 'Epic') AS ticker,
       max(shown) FILTER (heading = 'Name') AS name,
       max(number) FILTER (heading = 'MarketCap(m)') AS market_cap_m,
       max(number) FILTER (heading = 'Sharesinissue(m)') AS shares_m,
       max(number) FILTER (heading = 'P/Eratio') AS index_pe,
       max(number) FILTER (heading = 'DividendYield%') AS index_yield_pct
FROM cell_values
JOIN (SELECT capture_id, table_idx, label AS heading, min(col_idx) AS col_idx
      FROM cell_values WHERE names_column AND table_idx = 1 GROUP BY ALL)
    USING (capture_id, table_idx, col_idx)
WHERE NOT is_header
GROUP BY capture_id, row_idx
HAVING ticker IS NOT NULL
