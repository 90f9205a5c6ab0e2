-- uses: keyed_captures, capture_checks, listed_rows
WITH observed AS (
    SELECT page_key AS index_code, fetched_at::DATE AS seen_on, capture_id
    FROM (FROM keyed_captures WHERE is_good AND kind = 'members'
          QUALIFY row_number() OVER (PARTITION BY url, fetched_at::DATE
                                     ORDER BY fetched_at DESC, capture_id DESC) = 1)
    SEMI JOIN (FROM capture_checks WHERE has_members) USING (capture_id)
), listed AS (
    SELECT DISTINCT index_code, ticker, seen_on FROM observed JOIN listed_rows USING (capture_id)
), absent AS (
    SELECT index_code, ticker, observed.seen_on FROM observed JOIN listed USING (index_code)
    EXCEPT FROM listed
)
SELECT index_code, ticker, min(seen_on) AS valid_from, valid_to, count(*) AS observations
FROM (SELECT *, (SELECT min(a.seen_on) FROM absent a
                 WHERE (a.index_code, a.ticker) = (l.index_code, l.ticker) AND a.seen_on > l.seen_on) AS valid_to
      FROM listed l)
GROUP BY ALL
