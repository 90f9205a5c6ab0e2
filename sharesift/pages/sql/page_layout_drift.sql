-- uses: keyed_captures, cell_values
WITH found AS (
    SELECT fetched_at::DATE AS fetch_day, kind, expected,
           coalesce((SELECT min(table_idx) FROM cell_values c
                     WHERE c.capture_id = k.capture_id AND label = anchor), -1) AS found_idx
    FROM keyed_captures k
    JOIN (VALUES ('members', 'Epic', 1), ('figures', 'Epic', 1), ('company', 'Reportingdate', 9),
                 ('ratings', 'Current', 8)) anchors(kind, anchor, expected) USING (kind)
    WHERE is_good
)
SELECT fetch_day, kind, found_idx, count(*) AS captures,
       count(*) / sum(count(*)) OVER (PARTITION BY fetch_day, kind) AS day_share,
       found_idx = expected AS as_expected
FROM found
GROUP BY fetch_day, kind, found_idx, expected
