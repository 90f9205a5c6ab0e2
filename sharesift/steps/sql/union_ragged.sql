-- uses: index_fundamentals, latest_snapshot
SELECT * EXCLUDE source, source
FROM (SELECT *, 'universe' AS source FROM share_universe
      UNION ALL BY NAME
      SELECT snapshot_ts, ticker, market_cap_m, 'figures' AS source FROM index_fundamentals
      UNION ALL BY NAME
      SELECT sector, name, ticker, snapshot_ts, 'history' AS source FROM latest_snapshot)
