-- uses: company_details
SELECT * EXCLUDE (sector, activity) FROM company_details
