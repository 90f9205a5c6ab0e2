-- uses: keyed_captures, url_from_template
WITH tried AS (
    SELECT url, max(fetched_at) AS last_at, max(fetched_at) FILTER (is_good) AS last_good_at,
           coalesce(min(age) FILTER (is_good) - 1, count(*)) AS failures
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS age
          FROM keyed_captures)
    GROUP BY url
), judged AS (
    SELECT page_key AS ticker, kind, url,
           CASE WHEN last_at IS NULL THEN 'never_tried'
                WHEN failures > 0 THEN 'last_failed'
                WHEN last_at < (SELECT max(fetched_at) FROM captured_pages) - INTERVAL 14 DAY THEN 'stale'
           END AS reason,
           last_good_at, coalesce(failures, 0) AS failures_since
    FROM url_from_template LEFT JOIN tried USING (url)
)
SELECT *, row_number() OVER (ORDER BY ticker, kind) AS queue_pos FROM judged WHERE reason IS NOT NULL
