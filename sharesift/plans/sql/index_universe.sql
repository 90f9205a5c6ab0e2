-- uses: tag_source
SELECT ticker, name, index_name
FROM tag_source
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY source_id, row_idx) = 1
