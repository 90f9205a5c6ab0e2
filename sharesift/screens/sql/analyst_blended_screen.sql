-- uses: value_quality_screen, current_analyst_ratings
WITH rated AS (
    SELECT ticker, row_number() OVER (ORDER BY list_pos) - 1 AS row_pos, first_stage_rank, consensus,
           3 * buy_count + 2 * overweight_count + hold_count - underweight_count - 4 * sell_count AS analyst_score
    FROM value_quality_screen JOIN current_analyst_ratings USING (ticker)
), blended AS (
    SELECT *, CASE WHEN analyst_score IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS analyst_rank,
           analyst_rank + first_stage_rank AS blend_score
    FROM rated
    WINDOW w AS (ORDER BY analyst_score DESC NULLS LAST)
)
SELECT *, CASE WHEN blend_score IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS final_rank
FROM blended
WINDOW w AS (ORDER BY blend_score NULLS LAST)
