SELECT seq, snapshot_ts, try_cast(epoch_us(snapshot_ts)::HUGEINT * 1000 AS BIGINT) AS stamp_ns
FROM fundamentals_history
