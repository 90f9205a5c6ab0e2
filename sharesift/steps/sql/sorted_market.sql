-- uses: ranked_companies
SELECT list_pos, ticker, rank_sum FROM ranked_companies
