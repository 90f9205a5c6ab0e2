-- uses: value_quality_screen, current_analyst_ratings
WITH rated AS (
    SELECT ticker, first_stage_rank,
           CASE WHEN underweight_count + sell_count IS NOT NULL
                THEN repeat(buy_count::TEXT, 3) || repeat(overweight_count::TEXT, 2) || hold_count
           END AS recorded_score
    FROM value_quality_screen JOIN current_analyst_ratings USING (ticker)
), blended AS (
    SELECT *, CASE WHEN recorded_score IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS analyst_rank,
           analyst_rank + first_stage_rank AS blend_score
    FROM rated
    WINDOW w AS (ORDER BY recorded_score DESC NULLS LAST)
)
SELECT *, CASE WHEN blend_score IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS final_rank
FROM blended
WINDOW w AS (ORDER BY blend_score NULLS LAST)
