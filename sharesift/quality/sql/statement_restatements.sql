-- uses: statement_history
WITH firsts AS (
    FROM (SELECT 'stored' AS side, * FROM yearly_statements UNION ALL SELECT 'page', * FROM statement_history)
    QUALIFY row_number() OVER (PARTITION BY side, ticker, reporting_date ORDER BY period_pos) = 1
), numbers AS (
    SELECT side, ticker, reporting_date, item, try_cast(replace(text, ',', '') AS DOUBLE) AS number
    FROM firsts
    UNPIVOT (text FOR item IN (COLUMNS(* EXCLUDE (side, ticker, period_pos, fiscal_year, reporting_date))))
    WHERE regexp_full_match(text, '[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
)
SELECT ticker, reporting_date, item, s.number AS stored_value, p.number AS page_value,
       p.number - s.number AS difference
FROM numbers s JOIN numbers p USING (ticker, reporting_date, item)
WHERE s.side = 'stored' AND p.side = 'page' AND s.number <> p.number
