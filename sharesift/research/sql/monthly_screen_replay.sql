-- uses: clean_history, statement_numbers
WITH months AS (
    SELECT DISTINCT date_trunc('month', snapshot_ts)::DATE AS month_start FROM clean_history
), snapshots AS (
    SELECT month_start, ticker, seq, market_cap_m, roce_pct
    FROM months JOIN clean_history ON snapshot_ts::DATE <= last_day(month_start)
    QUALIFY row_number() OVER (PARTITION BY month_start, ticker ORDER BY snapshot_ts DESC, seq DESC) = 1
), reports AS (
    FROM months JOIN statement_numbers ON reporting_date <= last_day(month_start) - 90
    QUALIFY row_number() OVER (PARTITION BY month_start, ticker ORDER BY period_pos) = 1
), known AS (
    SELECT month_start, ticker, seq, period_pos,
           operating_profit / nullif(market_cap_m + total_liabilities - cash, 0) * 100 AS earnings_yield, roce_pct
    FROM snapshots JOIN reports USING (month_start, ticker)
), scored AS (
    SELECT *,
           CASE WHEN earnings_yield IS NOT NULL THEN (rank() OVER v + count(*) OVER v) / 2 END AS value_rank,
           CASE WHEN roce_pct IS NOT NULL THEN (rank() OVER q + count(*) OVER q) / 2 END AS quality_rank,
           value_rank + quality_rank AS rank_sum
    FROM known
    WINDOW v AS (PARTITION BY month_start ORDER BY earnings_yield DESC NULLS LAST),
           q AS (PARTITION BY month_start ORDER BY roce_pct DESC NULLS LAST)
)
SELECT * EXCLUDE rank_sum,
       CASE WHEN rank_sum IS NOT NULL THEN (rank() OVER s + count(*) OVER s) / 2 END AS first_stage_rank,
       row_number() OVER (PARTITION BY month_start ORDER BY rank_sum NULLS LAST, ticker) AS list_pos
FROM scored
WINDOW s AS (PARTITION BY month_start ORDER BY rank_sum NULLS LAST)
