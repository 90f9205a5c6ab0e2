-- uses: valued_companies, statement_numbers
WITH steady AS (
    SELECT ticker, periods, mean_profit, mean_profit / nullif(enterprise_value, 0) * 100 AS mean_yield, roce_pct
    FROM valued_companies
    JOIN (SELECT ticker, count(operating_profit)::INT AS periods, sum(operating_profit) / periods AS mean_profit
          FROM statement_numbers GROUP BY ticker HAVING periods >= 3) USING (ticker)
), scored AS (
    SELECT *,
           CASE WHEN mean_yield IS NOT NULL THEN (rank() OVER v + count(*) OVER v) / 2 END AS value_rank,
           CASE WHEN roce_pct IS NOT NULL THEN (rank() OVER q + count(*) OVER q) / 2 END AS quality_rank,
           value_rank + quality_rank AS rank_sum
    FROM steady
    WINDOW v AS (ORDER BY mean_yield DESC NULLS LAST), q AS (ORDER BY roce_pct DESC NULLS LAST)
)
SELECT ticker, row_number() OVER (ORDER BY rank_sum NULLS LAST, ticker) AS list_pos,
       periods, mean_profit, mean_yield, value_rank, quality_rank,
       CASE WHEN rank_sum IS NOT NULL THEN (rank() OVER s + count(*) OVER s) / 2 END AS first_stage_rank
FROM scored
WINDOW s AS (ORDER BY rank_sum NULLS LAST)
QUALIFY list_pos <= 30
