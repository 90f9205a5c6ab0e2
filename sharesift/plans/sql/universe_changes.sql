-- uses: index_universe, current_pages, capture_checks
WITH unreadable AS (
    SELECT index_name
    FROM index_sources
    ANTI JOIN (FROM current_pages JOIN capture_checks USING (capture_id) WHERE has_members)
        ON kind = 'members' AND page_key = index_code
)
SELECT ticker,
       CASE WHEN o.ticker IS NULL THEN 'joined'
            WHEN n.ticker IS NULL AND o.index_name IN (FROM unreadable) THEN 'unknown'
            WHEN n.ticker IS NULL THEN 'left'
            WHEN o.index_name <> n.index_name THEN 'moved'
            ELSE 'renamed' END AS change_kind,
       o.name AS old_name, o.index_name AS old_index_name, n.name AS new_name, n.index_name AS new_index_name
FROM share_universe o
FULL JOIN index_universe n USING (ticker)
WHERE o.index_name IS DISTINCT FROM n.index_name OR o.name IS DISTINCT FROM n.name
