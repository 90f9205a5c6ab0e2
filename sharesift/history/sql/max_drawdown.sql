-- uses: price_points, price_spikes
WITH points AS (
    SELECT ticker, snapshot_ts, price_p, max(price_p) OVER (PARTITION BY ticker ORDER BY snapshot_ts) AS peak_p
    FROM price_points ANTI JOIN price_spikes USING (seq)
), troughs AS (
    SELECT ticker, 1 - price_p / peak_p AS fall, peak_p, snapshot_ts AS trough_ts, price_p AS trough_p
    FROM points
    WHERE fall > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, snapshot_ts) = 1
)
SELECT ticker, coalesce(fall, 0) AS drawdown,
       min(snapshot_ts) FILTER (price_p = t.peak_p) AS peak_ts, t.peak_p, trough_ts, trough_p,
       min(snapshot_ts) FILTER (snapshot_ts > trough_ts AND price_p >= t.peak_p) AS recovered_ts
FROM points
LEFT JOIN troughs t USING (ticker)
GROUP BY ALL
