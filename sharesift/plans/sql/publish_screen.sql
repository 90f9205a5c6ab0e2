-- uses: value_quality_screen, analyst_blended_screen
SELECT ticker, name, snapshot_ts, sector, market_cap_m, roce_pct, operating_profit, enterprise_value,
       value_rank, quality_rank, shortlist.first_stage_rank, consensus, final_rank
FROM value_quality_screen shortlist
JOIN analyst_blended_screen USING (ticker)
