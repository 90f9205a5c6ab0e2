-- uses: current_pages, listed_rows
SELECT source_id, row_idx, ticker, name, fetched_at AS snapshot_ts,
       market_cap_m, shares_m, index_pe, index_yield_pct
FROM index_sources
JOIN current_pages ON kind = 'figures' AND page_key = index_code
JOIN listed_rows USING (capture_id)
