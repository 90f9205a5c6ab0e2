-- uses: keyed_captures, current_pages, url_from_template
WITH wanted AS (
    SELECT kind, index_code AS page_key, 'https://market.example/' || kind || '/' || index_code AS url
    FROM (SELECT index_code, unnest(['members', 'figures']) AS kind FROM index_sources)
    UNION ALL
    FROM url_from_template
)
SELECT wanted.*, (SELECT count(*) FROM captured_pages c WHERE c.url = wanted.url) AS attempts,
       capture_id, fetched_at, strlen(html) AS html_bytes
FROM wanted
LEFT JOIN current_pages USING (url)
