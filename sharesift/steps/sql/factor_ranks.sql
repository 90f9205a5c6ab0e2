-- uses: ranked_companies
SELECT ticker, earnings_yield, roce_pct, value_rank, quality_rank FROM ranked_companies
