-- uses: ranked_companies
WITH yields AS (
    SELECT ticker, quality_rank, first_stage_rank AS usual_rank,
           CASE WHEN enterprise_value = 0 AND operating_profit > 0 THEN 'inf'::DOUBLE
                WHEN enterprise_value = 0 AND operating_profit < 0 THEN '-inf'::DOUBLE
                ELSE earnings_yield END AS open_yield
    FROM ranked_companies
), scored AS (
    SELECT *, CASE WHEN open_yield IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS value_rank,
           value_rank + quality_rank AS rank_sum
    FROM yields
    WINDOW w AS (ORDER BY open_yield DESC NULLS LAST)
)
SELECT ticker,
       CASE WHEN open_yield IS NULL THEN 'missing' WHEN isfinite(open_yield) THEN 'finite'
            WHEN open_yield > 0 THEN 'plus_infinity' ELSE 'minus_infinity' END AS yield_kind,
       value_rank,
       CASE WHEN rank_sum IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS first_stage_rank,
       first_stage_rank - usual_rank AS rank_shift
FROM scored
WINDOW w AS (ORDER BY rank_sum NULLS LAST)
