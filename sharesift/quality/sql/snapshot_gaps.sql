SELECT *, (coalesce(next_seen, max(last_seen) OVER ()) - last_seen)::INT AS gap_days
FROM (SELECT *, lead(last_seen) OVER (PARTITION BY ticker ORDER BY last_seen) AS next_seen
      FROM (SELECT DISTINCT ticker, snapshot_ts::DATE AS last_seen FROM fundamentals_history))
QUALIFY gap_days > 45
