-- uses: cell_values, capture_checks, known_statement_labels
-- Table 9 of every capture that has statements, as one row per period.
WITH lines AS (
    SELECT capture_id, table_idx, line_no, min(row_idx) AS row_idx
    FROM cell_values JOIN known_statement_labels USING (label)
    WHERE table_idx = 9 AND col_idx = 0 AND NOT is_header
    GROUP BY ALL
), periods AS (
    SELECT capture_id, col_idx,
           CASE WHEN regexp_full_match(text, '\d{4}') THEN text::INT END AS fiscal_year
    FROM cell_values SEMI JOIN (FROM capture_checks WHERE has_statements) USING (capture_id)
    WHERE table_idx = 9 AND names_column AND col_idx > 0
), gathered AS (
    SELECT capture_id, col_idx, fiscal_year, map_from_entries(list((line_no, cleaned))) AS line
    FROM periods
    JOIN lines USING (capture_id)
    LEFT JOIN cell_values USING (capture_id, table_idx, row_idx, col_idx)
    GROUP BY ALL
)
SELECT capture_id, col_idx - 1 AS period_pos, fiscal_year, line[1] AS reporting_date,
       line[2] AS tangible_assets, line[3] AS intangible_assets, line[4] AS investments,
       line[5] AS total_non_current_assets, line[6] AS inventory, line[7] AS receivables,
       line[8] AS cash, line[9] AS other_current_assets, line[10] AS total_assets,
       line[11] AS short_term_liabilities, line[12] AS long_term_liabilities,
       line[13] AS other_liabilities, line[14] AS total_liabilities, line[15] AS net_assets,
       line[16] AS share_capital, line[17] AS minority_interests, line[18] AS retained_earnings,
       line[19] AS share_premium, line[20] AS other_equity, line[21] AS total_equity,
       line[22] AS operating_cash_flow, line[23] AS cash_flow_before_financing,
       line[24] AS cash_change, line[25] AS turnover, line[26] AS cost_of_sales,
       line[27] AS gross_profit, line[28] AS operating_profit, line[29] AS pre_tax_profit,
       line[30] AS net_profit
FROM gathered
