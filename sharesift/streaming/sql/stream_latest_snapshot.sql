-- uses: latest_snapshot
SELECT ticker, seq, snapshot_ts, name, sector, market_cap_m, roce_pct, rows_seen, first_ts
FROM latest_snapshot
JOIN (SELECT ticker, count(*) AS rows_seen, min(snapshot_ts) AS first_ts FROM fundamentals_history GROUP BY ALL)
    USING (ticker)
