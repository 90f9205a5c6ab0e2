-- uses: keyed_captures, listed_rows, detail_rows
WITH pages AS (
    SELECT kind, page_key, capture_id, fetched_at, fetched_at::DATE AS run_day
    FROM keyed_captures
    WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY url, fetched_at::DATE ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT run_day, source_id, row_idx, ticker, fetched_at AS snapshot_ts, market_cap_m, sector, price_p, roce_pct
FROM index_sources
JOIN pages ON kind = 'figures' AND page_key = index_code
JOIN listed_rows USING (capture_id)
JOIN (SELECT run_day, page_key AS ticker, sector, price_p, roce_pct
      FROM pages JOIN detail_rows USING (capture_id) WHERE kind = 'company') USING (run_day, ticker)
