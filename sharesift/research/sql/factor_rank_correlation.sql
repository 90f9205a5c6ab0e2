-- uses: monthly_screen_replay, monthly_price_bars
WITH factors AS (
    FROM monthly_screen_replay
    UNPIVOT INCLUDE NULLS (figure FOR factor IN (earnings_yield, roce_pct, first_stage_rank))
), ranks AS (
    SELECT month_start, factor, (rank() OVER f + count(*) OVER f) / 2 AS x, (rank() OVER r + count(*) OVER r) / 2 AS y
    FROM factors JOIN monthly_price_bars USING (month_start, ticker)
    WHERE figure + forward_return IS NOT NULL
    WINDOW f AS (PARTITION BY month_start, factor ORDER BY figure),
           r AS (PARTITION BY month_start, factor ORDER BY forward_return)
)
SELECT month_start, factor, count(x) AS pairs,
       CASE WHEN pairs >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (SELECT DISTINCT month_start, factor FROM factors)
LEFT JOIN ranks USING (month_start, factor)
GROUP BY month_start, factor
