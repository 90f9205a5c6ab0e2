-- uses: valued_companies
WITH scored AS (
    SELECT ticker,
           (rank() OVER v + count(*) OVER v) / 2 AS value_rank,
           (rank() OVER q + count(*) OVER q) / 2 AS quality_rank,
           (rank() OVER i + count(*) OVER i) / 2 AS income_rank,
           (rank() OVER b + count(*) OVER b) / 2 AS book_rank,
           (rank() OVER g + count(*) OVER g) / 2 AS gearing_rank,
           value_rank + quality_rank + income_rank + book_rank + gearing_rank AS rank_sum
    FROM valued_companies
    WHERE earnings_yield + roce_pct + dividend_yield_pct + price_to_book + net_gearing_pct IS NOT NULL
    WINDOW v AS (ORDER BY earnings_yield DESC), q AS (ORDER BY roce_pct DESC),
           i AS (ORDER BY dividend_yield_pct DESC), b AS (ORDER BY price_to_book),
           g AS (ORDER BY net_gearing_pct)
)
SELECT *, (rank() OVER s + count(*) OVER s) / 2 AS overall_rank FROM scored WINDOW s AS (ORDER BY rank_sum)
