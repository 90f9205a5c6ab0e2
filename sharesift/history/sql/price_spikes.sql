-- uses: price_points
SELECT *, CASE WHEN price_p > 10 * previous_p AND price_p > 10 * next_p THEN 'up'
               WHEN previous_p > 10 * price_p AND next_p > 10 * price_p THEN 'down' END AS direction
FROM (SELECT ticker, snapshot_ts, seq, price_p, lag(price_p) OVER w AS previous_p, lead(price_p) OVER w AS next_p
      FROM price_points
      WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_ts))
WHERE direction IS NOT NULL
