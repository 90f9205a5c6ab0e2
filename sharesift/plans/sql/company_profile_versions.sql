-- uses: standing_rows
WITH filled AS (
    SELECT ticker, snapshot_ts, last_value(name IGNORE NULLS) OVER w AS name,
           last_value(sector IGNORE NULLS) OVER w AS sector
    FROM standing_rows
    WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_ts)
), starts AS (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
              OR sector IS DISTINCT FROM lag(sector) OVER w AS is_new
    FROM filled
    WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_ts)
)
SELECT ticker, version_no, name, sector, min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to,
       count(*) AS snapshots
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY ticker ORDER BY snapshot_ts) AS version_no FROM starts)
GROUP BY ticker, version_no, name, sector
