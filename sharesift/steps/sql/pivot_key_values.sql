-- uses: company_details
SELECT ticker, sector, activity FROM company_details
