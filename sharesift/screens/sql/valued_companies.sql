-- uses: latest_snapshot, statement_numbers
SELECT *, market_cap_m + total_liabilities - cash AS enterprise_value,
       operating_profit / nullif(enterprise_value, 0) * 100 AS earnings_yield
FROM latest_snapshot
JOIN (FROM statement_numbers QUALIFY period_pos = min(period_pos) OVER (PARTITION BY ticker)) USING (ticker)
