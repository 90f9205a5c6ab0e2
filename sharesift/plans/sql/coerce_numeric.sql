WITH cells AS (
    SELECT column_name, text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
                THEN replace(text, ',', '') END AS digits
    FROM yearly_statements
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ticker, period_pos, fiscal_year))))
)
SELECT column_name, count(text) AS filled, count(text) - count(digits) AS not_numeric,
       CASE WHEN not_numeric > 0 THEN 'string'
            WHEN count(digits) FILTER (digits LIKE '%.%' OR try_cast(digits AS BIGINT) IS NULL) > 0 THEN 'double'
            ELSE 'bigint' END AS inferred_type,
       CASE WHEN not_numeric = 0 THEN min(digits::DOUBLE) END AS min_value,
       CASE WHEN not_numeric = 0 THEN max(digits::DOUBLE) END AS max_value,
       min(text) FILTER (digits IS NULL) AS first_offender
FROM cells
GROUP BY column_name
