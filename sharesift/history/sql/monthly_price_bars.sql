-- uses: price_points
WITH bars AS (
    SELECT ticker, date_trunc('month', snapshot_ts)::DATE AS month_start,
           arg_min(price_p, snapshot_ts) AS open_p, max(price_p) AS high_p, min(price_p) AS low_p,
           arg_max(price_p, snapshot_ts) AS close_p, count(*) AS points
    FROM price_points
    GROUP BY ALL
)
SELECT b.*, CASE WHEN n.close_p / b.close_p BETWEEN 0.1 AND 10 THEN n.close_p / b.close_p - 1 END AS forward_return
FROM bars b
LEFT JOIN bars n ON n.ticker = b.ticker AND n.month_start = b.month_start + INTERVAL 1 MONTH
