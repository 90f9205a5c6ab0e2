-- The fundamentals history with null for NaN and infinity. The first branch only sets the column order.
FROM fundamentals_history WHERE false
UNION ALL BY NAME
SELECT seq, ticker, name, snapshot_ts, week52_range, sector, activity,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (seq, ticker, name, snapshot_ts, week52_range, sector, activity)))
            THEN COLUMNS(* EXCLUDE (seq, ticker, name, snapshot_ts, week52_range, sector, activity)) END
FROM fundamentals_history
