-- uses: statement_numbers
SELECT ticker, period_pos, check_name, stated, computed
FROM statement_numbers, LATERAL (VALUES
    ('total_non_current_assets', total_non_current_assets, tangible_assets + intangible_assets + investments),
    ('total_assets', total_assets,
     total_non_current_assets + coalesce(inventory, 0) + receivables + cash + other_current_assets),
    ('total_liabilities', total_liabilities, short_term_liabilities + long_term_liabilities + other_liabilities),
    ('net_assets', net_assets, total_assets - total_liabilities),
    ('total_equity', total_equity, net_assets)
) checks(check_name, stated, computed)
WHERE abs(stated - computed) > 3
