WITH graded AS (
    SELECT DISTINCT rating_id, ticker, fetched_at, consensus,
           list_position(['Sell', 'Underweight', 'Hold', 'Overweight', 'Buy'], consensus) AS grade
    FROM rating_history
    WHERE grade IS NOT NULL
)
SELECT rating_id, ticker, fetched_at, lag(consensus) OVER w AS old_consensus, consensus AS new_consensus,
       grade - lag(grade) OVER w AS notches
FROM graded
WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, rating_id)
QUALIFY notches <> 0
