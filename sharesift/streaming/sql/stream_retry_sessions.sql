-- uses: keyed_captures
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, capture_id)
                           + INTERVAL 120 SECOND AS follows_gap
    FROM keyed_captures
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (NOT is_good) AS failures, arg_max(is_good, (fetched_at, capture_id)) AS recovered
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY url ORDER BY fetched_at, capture_id) AS burst
      FROM marked)
GROUP BY url, burst
HAVING failures > 0
