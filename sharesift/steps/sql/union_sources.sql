-- uses: tag_source, index_fundamentals
SELECT 'members' AS kind, source_id, row_idx, ticker, name FROM tag_source
UNION ALL
SELECT 'figures', source_id, row_idx, ticker, name FROM index_fundamentals
