-- uses: screen_run_recovery, price_points, price_spikes
WITH prices AS (
    SELECT ticker, snapshot_ts, price_p FROM price_points ANTI JOIN price_spikes USING (seq)
), picks AS (
    SELECT *, run_ts + to_days(horizon_days) AS ends_at
    FROM (SELECT *, unnest([91, 182, 364]) AS horizon_days FROM screen_run_recovery WHERE repeat_of IS NULL)
    WHERE ends_at <= (SELECT max(snapshot_ts) FROM fundamentals_history)
), trades AS (
    SELECT row_id, horizon_days, run_id, ticker, final_rank,
           arg_max(price_p, snapshot_ts) FILTER (snapshot_ts <= run_ts) AS buy_p,
           arg_max(price_p, snapshot_ts) FILTER (snapshot_ts > run_ts AND snapshot_ts <= ends_at) AS sell_p,
           max(snapshot_ts) FILTER (snapshot_ts > run_ts AND snapshot_ts <= ends_at) AS sold_at
    FROM picks LEFT JOIN prices USING (ticker)
    GROUP BY row_id, horizon_days, run_id, ticker, final_rank
)
SELECT *, sell_p / buy_p - 1 AS pick_return,
       avg(sell_p / buy_p - 1) OVER (PARTITION BY run_id, horizon_days) AS run_return
FROM trades
