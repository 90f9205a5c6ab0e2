-- uses: clean_history
FROM clean_history QUALIFY seq = max(seq) OVER (PARTITION BY ticker, snapshot_ts)
