-- uses: index_fundamentals, company_details
SELECT source_id, row_idx,
       (SELECT coalesce(max(seq), -1) FROM fundamentals_history)
           + row_number() OVER (ORDER BY source_id, row_idx) AS seq,
       * EXCLUDE (source_id, row_idx)
FROM index_fundamentals
JOIN company_details USING (ticker)
