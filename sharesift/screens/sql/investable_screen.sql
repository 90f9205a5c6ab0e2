-- uses: ranked_companies
WITH scored AS (
    SELECT ticker, index_name, earnings_yield, roce_pct, first_stage_rank AS market_rank,
           (rank() OVER v + count(*) OVER v) / 2 AS value_rank,
           (rank() OVER q + count(*) OVER q) / 2 AS quality_rank
    FROM ranked_companies JOIN share_universe USING (ticker)
    WHERE market_cap_m >= 100 AND enterprise_value > 0 AND earnings_yield + roce_pct IS NOT NULL
      AND coalesce(sector, '') NOT IN ('Lending & Deposits', 'Risk Cover')
      AND (SELECT max(snapshot_ts)::DATE FROM fundamentals_history) - snapshot_ts::DATE <= 90
    WINDOW v AS (ORDER BY earnings_yield DESC), q AS (ORDER BY roce_pct DESC)
)
SELECT ticker, row_number() OVER (ORDER BY value_rank + quality_rank, ticker) AS list_pos, index_name,
       earnings_yield, roce_pct, value_rank, quality_rank,
       (rank() OVER s + count(*) OVER s) / 2 AS first_stage_rank, market_rank
FROM scored
WINDOW s AS (ORDER BY value_rank + quality_rank)
QUALIFY list_pos <= 30
