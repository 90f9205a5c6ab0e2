-- uses: valued_companies
-- A tie runs from rank() to count(*), since the default frame includes a row's equals.
WITH scored AS (
    SELECT *,
           CASE WHEN earnings_yield IS NOT NULL THEN (rank() OVER v + count(*) OVER v) / 2 END AS value_rank,
           CASE WHEN roce_pct IS NOT NULL THEN (rank() OVER q + count(*) OVER q) / 2 END AS quality_rank,
           value_rank + quality_rank AS rank_sum
    FROM valued_companies
    WINDOW v AS (ORDER BY earnings_yield DESC NULLS LAST), q AS (ORDER BY roce_pct DESC NULLS LAST)
)
SELECT *, CASE WHEN rank_sum IS NOT NULL THEN (rank() OVER s + count(*) OVER s) / 2 END AS first_stage_rank,
       row_number() OVER (ORDER BY rank_sum NULLS LAST, ticker) AS list_pos
FROM scored
WINDOW s AS (ORDER BY rank_sum NULLS LAST)
