-- uses: price_points
SELECT ticker, snapshot_ts, price_p, count(*) OVER w AS points, max(price_p) OVER w AS high_p,
       min(price_p) OVER w AS low_p, avg(price_p) OVER w AS mean_p
FROM price_points
WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_ts RANGE INTERVAL 364 DAY PRECEDING)
