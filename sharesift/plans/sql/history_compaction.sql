-- uses: clean_history, standing_rows
SELECT ticker, snapshot_ts, seq, date_trunc('month', snapshot_ts)::DATE AS month_start,
       market_cap_m, roce_pct, copies, corrected
FROM standing_rows
JOIN (SELECT ticker, snapshot_ts, sum(times)::BIGINT AS copies, count(*) > 1 AS corrected
      FROM (SELECT * EXCLUDE seq, count(*) AS times FROM clean_history GROUP BY ALL)
      GROUP BY ALL) USING (ticker, snapshot_ts)
