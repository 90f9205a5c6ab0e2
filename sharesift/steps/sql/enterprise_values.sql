-- uses: valued_companies
SELECT ticker, market_cap_m, total_liabilities, cash, enterprise_value FROM valued_companies
