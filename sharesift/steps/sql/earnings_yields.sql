-- uses: valued_companies
SELECT ticker, operating_profit, enterprise_value, earnings_yield FROM valued_companies
