-- uses: clean_history
SELECT seq, ticker, name, snapshot_ts, sector, market_cap_m, roce_pct FROM clean_history
