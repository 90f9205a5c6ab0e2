-- uses: monthly_price_bars
SELECT ticker, count(*) AS months, avg(forward_return) AS mean_return, stddev_samp(forward_return) AS volatility,
       CASE WHEN min(market) < max(market) THEN regr_slope(forward_return, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(forward_return, market) END AS alpha
FROM (SELECT *, avg(forward_return) OVER (PARTITION BY month_start) AS market
      FROM monthly_price_bars WHERE forward_return IS NOT NULL)
GROUP BY ticker
HAVING count(*) >= 12
