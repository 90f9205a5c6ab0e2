-- uses: valued_companies
WITH points AS (
    SELECT ticker, sector, enterprise_value, ln(enterprise_value) AS y, ln(operating_profit) AS x, roce_pct AS z
    FROM valued_companies
    WHERE roce_pct IS NOT NULL AND operating_profit > 0 AND enterprise_value > 0
), fits AS (
    SELECT sector, CASE grouping(sector) WHEN 0 THEN 'sector' ELSE 'market' END AS fit_scope,
           (regr_slope(y, x) - regr_slope(y, z) * regr_slope(z, x)) / (1 - corr(x, z) ^ 2) AS profit_slope,
           (regr_slope(y, z) - regr_slope(y, x) * regr_slope(x, z)) / (1 - corr(x, z) ^ 2) AS roce_slope,
           avg(y) - profit_slope * avg(x) - roce_slope * avg(z) AS intercept
    FROM points
    GROUP BY ROLLUP (sector)
    HAVING count(*) >= 10 AND min(x) < max(x) AND min(z) < max(z) AND 1 - corr(x, z) ^ 2 > 1e-12
)
SELECT ticker, points.sector, fit_scope, enterprise_value, intercept, profit_slope, roce_slope,
       exp(intercept + profit_slope * x + roce_slope * z) AS fair_value, enterprise_value / fair_value AS value_ratio
FROM points
JOIN fits ON fits.sector = points.sector OR fit_scope = 'market'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fit_scope = 'market') = 1
