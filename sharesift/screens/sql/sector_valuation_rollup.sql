-- uses: ranked_companies
SELECT ['index_sector', 'index', 'sector', 'all'][grouping(index_name, sector) + 1] AS grain, index_name, sector,
       count(*) AS companies, count(*) FILTER (list_pos <= 30) AS shortlisted, sum(market_cap_m) AS total_cap_m,
       median(earnings_yield) AS median_yield, median(roce_pct) AS median_roce,
       100 * sum(operating_profit) FILTER (enterprise_value > 0)
           / sum(enterprise_value) FILTER (enterprise_value > 0 AND operating_profit IS NOT NULL) AS pooled_yield
FROM ranked_companies
LEFT JOIN share_universe USING (ticker)
GROUP BY CUBE (index_name, sector)
HAVING count(*) > 0
