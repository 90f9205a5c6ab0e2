-- uses: latest_snapshot
SELECT row_number() OVER (ORDER BY ticker) - 1 AS row_pos,
       nullif(ticker, '') AS ticker, nullif(name, '') AS name,
       try_cast(epoch_us(snapshot_ts)::HUGEINT * 1000 AS BIGINT) AS stamp_ns,
       nullif(sector, '') AS sector, nullif(activity, '') AS activity,
       nullif(week52_range, '') AS week52_range, market_cap_m, roce_pct,
       CASE WHEN stamp_ns IS NOT NULL THEN snapshot_ts END AS snapshot_ts
FROM latest_snapshot
