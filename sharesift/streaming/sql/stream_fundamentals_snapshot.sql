-- uses: keyed_captures, listed_rows, detail_rows
SELECT l.capture_id AS list_capture_id, row_idx, c.capture_id AS company_capture_id, ticker,
       l.fetched_at AS snapshot_ts, market_cap_m, sector, price_p, roce_pct
FROM (FROM keyed_captures JOIN listed_rows USING (capture_id) WHERE is_good AND kind = 'figures') l
JOIN (FROM keyed_captures JOIN detail_rows USING (capture_id) WHERE is_good AND kind = 'company') c
    ON c.page_key = ticker AND c.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 3 HOUR
