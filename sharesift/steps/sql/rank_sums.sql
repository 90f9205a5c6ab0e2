-- uses: ranked_companies
SELECT ticker, value_rank, quality_rank, rank_sum FROM ranked_companies
