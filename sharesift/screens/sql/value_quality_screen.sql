-- uses: ranked_companies
SELECT ticker, list_pos, name, sector, snapshot_ts, market_cap_m, roce_pct, operating_profit,
       enterprise_value, earnings_yield, value_rank, quality_rank, rank_sum, first_stage_rank
FROM ranked_companies
WHERE list_pos <= 30
