-- uses: ranked_companies
SELECT ticker, list_pos, sector, market_cap_m, roce_pct, operating_profit, enterprise_value,
       earnings_yield, value_rank, quality_rank, first_stage_rank
FROM ranked_companies
