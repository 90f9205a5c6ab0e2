-- uses: clean_history
FROM clean_history QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ts DESC, seq DESC) = 1
