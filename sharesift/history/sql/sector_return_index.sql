-- uses: price_points, monthly_price_bars
WITH closes AS (
    SELECT ticker, date_trunc('month', snapshot_ts)::DATE AS month_start, sector, market_cap_m
    FROM price_points
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY ticker, month_start)
), months AS (
    SELECT sector, month_start, count(*) AS companies, sum(market_cap_m) AS total_cap_m,
           sum(market_cap_m * forward_return) / sum(market_cap_m) AS sector_return
    FROM monthly_price_bars JOIN closes USING (ticker, month_start)
    WHERE forward_return IS NOT NULL AND sector IS NOT NULL AND market_cap_m > 0
    GROUP BY ALL
)
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY month_start) AS index_level
FROM months
