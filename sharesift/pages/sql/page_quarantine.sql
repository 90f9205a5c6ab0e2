-- uses: url_from_template, current_pages, capture_checks
SELECT wanted.page_key AS ticker, stage, url,
       CASE WHEN capture_id IS NULL THEN 'missing_page'
            WHEN coalesce(table_count, 0) <= last_table THEN 'missing_table'
            ELSE 'missing_label' END AS reason
FROM url_from_template wanted
JOIN (VALUES ('company', 'details', 3), ('company', 'statements', 9), ('ratings', 'ratings', 8))
    stages(kind, stage, last_table) USING (kind)
LEFT JOIN current_pages USING (url)
LEFT JOIN capture_checks USING (capture_id)
WHERE CASE stage WHEN 'details' THEN has_details WHEN 'statements' THEN has_statements
                 ELSE has_ratings END IS NOT TRUE
