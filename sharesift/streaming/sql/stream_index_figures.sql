-- uses: keyed_captures, listed_rows
SELECT DISTINCT page_key AS index_code, fetched_at AS snapshot_ts, sha256(html) AS page_sha256,
       listed_rows.* EXCLUDE capture_id
FROM keyed_captures
JOIN listed_rows USING (capture_id)
WHERE is_good AND kind = 'figures'
