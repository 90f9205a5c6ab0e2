SELECT ticker, row_number() OVER (ORDER BY ticker) AS queue_pos FROM share_universe
