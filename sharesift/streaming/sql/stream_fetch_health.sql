-- uses: keyed_captures
SELECT date_trunc('hour', fetched_at) AS hour_start, kind, count(*) AS attempts,
       count(*) FILTER (is_good) AS good,
       count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (NOT is_good AND http_status <> 429) AS other_failures,
       (attempts - good) / attempts AS failure_share,
       attempts >= 5 AND good < attempts / 2 AS alert
FROM keyed_captures
GROUP BY hour_start, kind
