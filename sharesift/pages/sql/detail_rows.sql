-- uses: cell_values, capture_checks
-- Tables 2 and 3 of every capture that has company details.
WITH labels AS (
    SELECT capture_id, table_idx, col_idx + 1 AS col_idx, min(row_idx) AS row_idx,
           CASE WHEN table_idx = 2 THEN 'profile' WHEN col_idx = 0 THEN 'left' ELSE 'right' END
               || ':' || label AS item
    FROM cell_values
    WHERE NOT is_header AND (table_idx, col_idx) IN ((2, 0), (3, 0), (3, 2))
    GROUP BY capture_id, table_idx, cell_values.col_idx, label
)
SELECT capture_id,
       max(number) FILTER (item = 'left:LatestSharePrice(p)') AS price_p,
       max(number) FILTER (item = 'left:MarketCapitalisation(m)') AS page_market_cap_m,
       max(number) FILTER (item = 'left:Shareinissue(m)') AS page_shares_m,
       max(number) FILTER (item = 'left:P/ERatio') AS pe_ratio,
       max(number) FILTER (item = 'left:Totaldividendspershare(p)') AS dividend_p,
       max(number) FILTER (item = 'left:DividendYield(%)') AS dividend_yield_pct,
       max(number) FILTER (item = 'left:Dividendcover(x)') AS dividend_cover,
       max(number) FILTER (item = 'left:NAVpershare(p)') AS nav_p,
       max(number) FILTER (item = 'left:Earningpershare(p)') AS eps_p,
       max(shown) FILTER (item = 'left:52weekhigh/low') AS week52_range,
       max(shown) FILTER (item = 'profile:Sector') AS sector,
       max(shown) FILTER (item = 'profile:Activites') AS activity,
       max(number) FILTER (item = 'right:NetGearing(%)') AS net_gearing_pct,
       max(number) FILTER (item = 'right:GrossGearing(%)') AS gross_gearing_pct,
       max(number) FILTER (item = 'right:DebtRatio') AS debt_ratio,
       max(number) FILTER (item = 'right:Debt-to-EquityRatio') AS debt_to_equity,
       max(number) FILTER (item = 'right:Assets/EquityRatio') AS assets_to_equity,
       max(number) FILTER (item = 'right:Cash/EquityRatio') AS cash_to_equity,
       max(number) FILTER (item = 'right:Pricetobookvalue') AS price_to_book,
       max(number) FILTER (item = 'right:ROCE(%)') AS roce_pct,
       max(number) FILTER (item = 'right:EPSGrowth(%)') AS eps_growth_pct,
       max(number) FILTER (item = 'right:DPSGrowth(%)') AS dps_growth_pct
FROM labels
LEFT JOIN cell_values USING (capture_id, table_idx, row_idx, col_idx)
SEMI JOIN (FROM capture_checks WHERE has_details) USING (capture_id)
GROUP BY capture_id
