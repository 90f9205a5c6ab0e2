SELECT *, (SELECT max(snapshot_ts)::DATE FROM fundamentals_history) AS as_of FROM share_universe
