-- uses: latest_snapshot
SELECT * EXCLUDE (seq, index_pe) FROM latest_snapshot
