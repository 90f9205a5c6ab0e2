-- uses: monthly_screen_replay, monthly_price_bars
SELECT *, product(1 + coalesce(portfolio_return, 0)) OVER (ORDER BY month_start) AS portfolio_growth,
       product(1 + coalesce(market_return, 0)) OVER (ORDER BY month_start) AS market_growth
FROM (SELECT month_start, count(*) FILTER (list_pos <= 30) AS holdings,
             count(forward_return) FILTER (list_pos <= 30) AS priced,
             avg(forward_return) FILTER (list_pos <= 30) AS portfolio_return,
             avg(forward_return) AS market_return
      FROM monthly_screen_replay LEFT JOIN monthly_price_bars USING (month_start, ticker)
      GROUP BY ALL)
