-- uses: valued_companies
WITH scored AS (
    SELECT *, count(*) OVER (PARTITION BY sector) AS sector_size,
           CASE WHEN earnings_yield IS NOT NULL THEN (rank() OVER v + count(*) OVER v) / 2 END AS value_rank,
           CASE WHEN roce_pct IS NOT NULL THEN (rank() OVER q + count(*) OVER q) / 2 END AS quality_rank,
           value_rank + quality_rank AS rank_sum
    FROM valued_companies
    WHERE sector IS NOT NULL
    WINDOW v AS (PARTITION BY sector ORDER BY earnings_yield DESC NULLS LAST),
           q AS (PARTITION BY sector ORDER BY roce_pct DESC NULLS LAST)
)
SELECT ticker, sector, (row_number() OVER (PARTITION BY sector ORDER BY rank_sum, ticker))::INT AS sector_pos,
       sector_size, earnings_yield, roce_pct, value_rank, quality_rank,
       (rank() OVER s + count(*) OVER s) / 2 AS sector_rank
FROM scored
WHERE rank_sum IS NOT NULL
WINDOW s AS (PARTITION BY sector ORDER BY rank_sum)
QUALIFY sector_pos <= 5
