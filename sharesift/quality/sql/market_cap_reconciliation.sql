-- uses: clean_history, latest_snapshot
SELECT seq, ticker, snapshot_ts, market_cap_m, page_market_cap_m, market_cap_m - page_market_cap_m AS gap_m,
       gap_m / page_market_cap_m * 100 AS gap_pct, price_p * page_shares_m / 100 AS implied_cap_m,
       seq IN (SELECT seq FROM latest_snapshot) AS is_latest
FROM clean_history
WHERE page_market_cap_m > 0 AND abs(gap_m) > 1 AND abs(gap_m) > page_market_cap_m / 20
