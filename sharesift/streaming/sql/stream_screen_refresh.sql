-- uses: value_quality_screen
SELECT ticker, list_pos, snapshot_ts, earnings_yield, roce_pct, value_rank, quality_rank, first_stage_rank
FROM value_quality_screen
