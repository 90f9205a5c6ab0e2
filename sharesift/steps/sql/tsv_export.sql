-- uses: rank_all_companies
SELECT list_pos, * EXCLUDE list_pos REPLACE (nullif(ticker, '') AS ticker, nullif(sector, '') AS sector)
FROM rank_all_companies
