-- uses: monthly_screen_replay, monthly_deciles
SELECT *, cases / sum(cases) OVER (PARTITION BY from_decile) AS from_share
FROM (SELECT d.decile AS from_decile, coalesce(later.decile, 0) AS to_decile, count(*) AS cases
      FROM monthly_deciles d
      LEFT JOIN monthly_deciles later
          ON later.ticker = d.ticker AND later.month_start = d.month_start + INTERVAL 12 MONTH
      WHERE (d.month_start + INTERVAL 12 MONTH)::DATE IN (SELECT month_start FROM monthly_screen_replay)
      GROUP BY ALL)
