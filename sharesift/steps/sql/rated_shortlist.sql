-- uses: value_quality_screen
SELECT ticker, list_pos, first_stage_rank,
       try_cast(regexp_extract(COLUMNS('_count$'), '^\d{1,9}$') AS BIGINT), consensus
FROM value_quality_screen
JOIN rating_history USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, rating_id DESC) = 1
