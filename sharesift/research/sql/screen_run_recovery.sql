WITH cleaned AS (
    SELECT row_id, ticker, name, snapshot_ts, sector, consensus,
           CASE WHEN isfinite(COLUMNS('_m$|_pct$|_profit$|_value$|_rank$'))
                THEN COLUMNS('_m$|_pct$|_profit$|_value$|_rank$') + 0.0 END
    FROM past_screens
), marked AS (
    SELECT *, coalesce(final_rank, 'inf') AS height, lag(coalesce(final_rank, 'inf')) OVER (ORDER BY row_id) AS before
    FROM cleaned
), numbered AS (
    SELECT *, max(row_id) FILTER (before IS NULL OR height < before) OVER (ORDER BY row_id) AS run_id FROM marked
), runs AS (
    SELECT run_id, max(snapshot_ts) AS run_ts, count(*) AS run_rows,
           list_sort(list((ticker, name, snapshot_ts, sector, market_cap_m, roce_pct, operating_profit,
                           enterprise_value, value_rank, quality_rank, first_stage_rank, consensus,
                           final_rank))) AS content
    FROM numbered GROUP BY run_id
), judged AS (
    SELECT *, nullif(min(run_id) OVER (PARTITION BY content), run_id) AS repeat_of FROM runs
)
SELECT row_id, ticker, final_rank, run_id, run_ts, run_rows, repeat_of FROM numbered JOIN judged USING (run_id)
