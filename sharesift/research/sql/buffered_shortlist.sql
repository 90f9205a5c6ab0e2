-- uses: monthly_screen_replay
-- A row without a ticker carries the recursion across months in which nothing is held.
WITH RECURSIVE places AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY month_start) AS month_no, * FROM monthly_screen_replay
), eligible AS MATERIALIZED (
    SELECT month_no, month_start, ticker, list_pos FROM places WHERE first_stage_rank IS NOT NULL
    UNION ALL
    SELECT DISTINCT month_no, month_start, NULL, NULL FROM places
), held(month_no, month_start, ticker, list_pos, held_since) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::TEXT, NULL::BIGINT, NULL::DATE
    UNION ALL
    SELECT e.*, coalesce(kept.held_since, e.month_start)
    FROM eligible e
    JOIN (SELECT DISTINCT month_no + 1 AS month_no FROM held) USING (month_no)
    LEFT JOIN held kept ON kept.ticker = e.ticker AND e.list_pos <= 60
    QUALIFY row_number() OVER (ORDER BY kept.ticker IS NULL, e.list_pos NULLS LAST) <= 30 OR e.ticker IS NULL
)
SELECT * EXCLUDE month_no FROM held WHERE ticker IS NOT NULL
