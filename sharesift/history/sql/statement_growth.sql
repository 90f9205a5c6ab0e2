-- uses: statement_numbers
WITH pairs AS (
    SELECT s.ticker, s.period_pos, s.fiscal_year, s.turnover, s.operating_profit,
           e.turnover AS old_turnover, e.operating_profit AS old_profit
    FROM statement_numbers s
    LEFT JOIN statement_numbers e ON e.ticker = s.ticker AND e.period_pos = s.period_pos + 1
)
SELECT * EXCLUDE (old_turnover, old_profit),
       CASE WHEN turnover > 0 THEN operating_profit / turnover * 100 END AS margin_pct,
       CASE WHEN old_turnover > 0 THEN (turnover - old_turnover) / old_turnover * 100 END AS turnover_growth_pct,
       CASE WHEN old_profit > 0 THEN (operating_profit - old_profit) / old_profit * 100 END AS profit_growth_pct,
       (SELECT min(flat.period_pos) FROM pairs flat
        WHERE flat.ticker = p.ticker AND flat.period_pos >= p.period_pos
          AND (flat.operating_profit > flat.old_profit) IS NOT TRUE) - period_pos AS rising_periods
FROM pairs p
