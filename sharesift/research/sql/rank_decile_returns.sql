-- uses: monthly_deciles, monthly_price_bars
SELECT month_start, decile, count(*) AS companies, count(forward_return) AS priced,
       avg(forward_return) AS mean_return, median(forward_return) AS median_return
FROM monthly_deciles
LEFT JOIN monthly_price_bars USING (month_start, ticker)
GROUP BY ALL
