-- uses: cell_values
-- For every capture with a table: which collectors could use it.
SELECT capture_id,
       max(table_idx) + 1 AS table_count,
       count_if(table_idx = 1 AND names_column AND label = 'Epic') > 0 AS has_figures,
       has_figures AND count_if(table_idx = 1 AND names_column AND label = 'Name') > 0 AS has_members,
       count_if(table_idx = 2 AND NOT is_header AND col_idx = 0 AND label = 'Name') > 0
           AND count_if(table_idx = 3 AND col_idx >= 3) > 0 AS has_details,
       count_if(table_idx = 9 AND NOT is_header AND col_idx = 0 AND label = 'Reportingdate') > 0
           AND count_if(table_idx = 9 AND is_header) > 0 AS has_statements,
       count(DISTINCT label) FILTER (table_idx = 8 AND names_column
           AND label IN ('3MonthsAgo', '1MonthAgo', 'Current')) = 3 AS has_ratings
FROM cell_values
GROUP BY capture_id
