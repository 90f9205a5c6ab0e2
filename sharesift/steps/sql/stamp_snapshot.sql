-- uses: index_fundamentals
SELECT source_id, row_idx, ticker, snapshot_ts FROM index_fundamentals
