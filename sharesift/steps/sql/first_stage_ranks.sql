-- uses: ranked_companies
SELECT ticker, rank_sum, first_stage_rank FROM ranked_companies
