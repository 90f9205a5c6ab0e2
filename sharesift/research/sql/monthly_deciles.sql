-- uses: monthly_screen_replay
SELECT month_start, ticker, ((10 * list_pos - 1) // count(*) OVER (PARTITION BY month_start) + 1)::INT AS decile
FROM monthly_screen_replay
WHERE first_stage_rank IS NOT NULL
