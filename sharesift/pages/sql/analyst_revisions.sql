-- uses: rating_columns
WITH scores AS (
    SELECT ticker, period,
           3 * buy_count + 2 * overweight_count + hold_count - underweight_count - 4 * sell_count AS score
    FROM rating_columns
), changes AS (
    SELECT ticker,
           max(score) FILTER (period = 'Current') AS score_now,
           max(score) FILTER (period = '1MonthAgo') AS score_1m,
           max(score) FILTER (period = '3MonthsAgo') AS score_3m,
           score_now - score_1m AS change_1m,
           score_now - score_3m AS change_3m
    FROM scores
    GROUP BY ticker
)
SELECT *, CASE WHEN change_3m IS NOT NULL THEN (rank() OVER w + count(*) OVER w) / 2 END AS revision_rank
FROM changes
WINDOW w AS (ORDER BY change_3m DESC NULLS LAST)
