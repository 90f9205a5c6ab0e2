-- uses: keyed_captures
FROM keyed_captures
WHERE is_good
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
