-- uses: monthly_screen_replay
WITH places AS (
    SELECT month_start, dense_rank() OVER (ORDER BY month_start) AS month_no, ticker, list_pos
    FROM monthly_screen_replay
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, spell ORDER BY month_no) AS months_listed
    FROM (SELECT month_no, ticker, month_no - row_number() OVER (PARTITION BY ticker ORDER BY month_no) AS spell
          FROM places WHERE list_pos <= 30)
), moves AS (
    SELECT month_no, ticker, coalesce(listed.months_listed, earlier.months_listed)::INT AS months_listed,
           CASE WHEN earlier.ticker IS NULL THEN 'entered' WHEN listed.ticker IS NULL THEN 'left'
                ELSE 'stayed' END AS movement
    FROM runs listed
    FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM runs) earlier USING (month_no, ticker)
)
SELECT months.month_start, ticker, movement, list_pos, previous_pos, months_listed
FROM moves
JOIN (SELECT DISTINCT month_no, month_start FROM places) months USING (month_no)
LEFT JOIN places USING (month_no, ticker)
LEFT JOIN (SELECT month_no + 1 AS month_no, ticker, list_pos AS previous_pos FROM places) USING (month_no, ticker)
