-- uses: clean_history
SELECT date_trunc('month', snapshot_ts)::DATE AS month_start, column_name, count(*) AS row_count,
       count(*) - count(figure) AS missing, count(*) FILTER (figure = 0) AS zeros,
       count(*) FILTER (figure < 0) AS negatives, count(DISTINCT figure) AS distinct_values,
       min(figure) AS min_value, max(figure) AS max_value, avg(figure) AS mean_value
FROM clean_history
UNPIVOT INCLUDE NULLS (figure FOR column_name IN (
    COLUMNS(* EXCLUDE (seq, ticker, name, snapshot_ts, week52_range, sector, activity))))
GROUP BY ALL
