-- uses: rated_shortlist
SELECT row_number() OVER (ORDER BY list_pos) - 1 AS row_pos, ticker, first_stage_rank FROM rated_shortlist
