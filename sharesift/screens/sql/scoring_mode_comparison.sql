-- uses: ranked_companies, scored_ratings
WITH blended AS (
    SELECT ticker, first_stage_rank, analyst_score, recorded_score,
           first_stage_rank + (rank() OVER w + count(*) OVER w) / 2 AS weighted,
           first_stage_rank + (rank() OVER r + count(*) OVER r) / 2 AS recorded
    FROM ranked_companies
    JOIN (FROM scored_ratings
          QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, rating_id DESC) = 1)
        USING (ticker)
    WHERE first_stage_rank IS NOT NULL AND analyst_score IS NOT NULL
    WINDOW w AS (ORDER BY analyst_score DESC), r AS (ORDER BY recorded_score DESC)
)
SELECT * EXCLUDE (weighted, recorded),
       (rank() OVER w + count(*) OVER w) / 2 AS weighted_final_rank,
       (rank() OVER r + count(*) OVER r) / 2 AS recorded_final_rank,
       recorded_final_rank - weighted_final_rank AS rank_gap
FROM blended
WINDOW w AS (ORDER BY weighted), r AS (ORDER BY recorded)
