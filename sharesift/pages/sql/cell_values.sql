-- uses: html_table_cells
-- Every cell as a label, as text unless missing, and as a number if it is one.
SELECT *,
       replace(text, ' ', '') AS label,
       CASE WHEN text NOT IN ('N/A', 'n/a', 'NA', '#N/A', 'NaN', 'nan', 'NULL', 'null') THEN text END AS shown,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
            THEN replace(text, ',', '')::DOUBLE END AS number,
       CASE WHEN number IS NULL THEN shown ELSE replace(text, ',', '') END AS cleaned,
       coalesce(row_idx = max(row_idx) FILTER (is_header) OVER (PARTITION BY capture_id, table_idx), false)
           AS names_column
FROM html_table_cells
