-- Every filled place of every table. Named entities are limited to those that the sites use.
WITH RECURSIVE tokens AS (
    SELECT capture_id, pos, token, lower(regexp_extract(token, '(?i)^<(/?[a-z][a-z0-9]*)', 1)) AS tag
    FROM (SELECT capture_id, unnest(found) AS token, generate_subscripts(found, 1) AS pos
          FROM (SELECT capture_id, regexp_extract_all(html,
                    '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)'
                    || '|<[a-z!?/](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>?|&#?\w+;|[^<&]+|[<&]') AS found
                FROM captured_pages))
), balanced AS (
    SELECT *, sum((tag = 'table')::INT - (tag = '/table')::INT)
                  OVER (PARTITION BY capture_id ORDER BY pos) AS balance
    FROM tokens
    WHERE regexp_full_match(tag, '/?t(able|head|body|foot|r|d|h)') OR NOT regexp_matches(token, '^<.')
), levelled AS (
    SELECT *, balance - least(0, min(balance) OVER (PARTITION BY capture_id ORDER BY pos)) AS depth
    FROM balanced
), owned AS (
    SELECT *, max(pos) FILTER (tag = 'table') OVER (PARTITION BY capture_id, depth ORDER BY pos) AS tbl
    FROM levelled
    WHERE depth > 0 AND tag <> '/table'
), placed AS MATERIALIZED (
    SELECT *,
           count(*) FILTER (tag = 'tr') OVER so_far - 1 AS row_idx,
           max(pos) FILTER (tag <> '') OVER so_far AS last_tag,
           coalesce(arg_max(tag, pos) FILTER (regexp_matches(tag, 'thead|tbody|tfoot')) OVER so_far
                    = 'thead', false) AS in_thead
    FROM owned
    WINDOW so_far AS (PARTITION BY capture_id, tbl ORDER BY pos)
), cells AS MATERIALIZED (
    SELECT capture_id, tbl, row_idx, in_thead,
           row_number() OVER (PARTITION BY capture_id, tbl ORDER BY last_tag) AS cell_no,
           max(tag) AS kind,
           greatest(1, try_cast(regexp_extract(arg_min(token, pos), '(?i)colspan\W+(\d+)', 1) AS INT)) AS wide,
           greatest(1, try_cast(regexp_extract(arg_min(token, pos), '(?i)rowspan\W+(\d+)', 1) AS INT)) AS down,
           nullif(trim(regexp_replace(string_agg(CASE
               WHEN tag <> '' THEN ''
               WHEN regexp_full_match(token, '&#\d+;') THEN chr(token[3:-2]::INT)
               WHEN regexp_full_match(token, '&#x[0-9a-fA-F]+;') THEN chr(('0' || token[3:-2])::INT)
               ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                  '&nbsp;': ' ', '&copy;': '©'}[token], token)
           END, '' ORDER BY pos), '[\s\p{Z}]+', ' ', 'g')), '') AS text
    FROM placed
    GROUP BY capture_id, tbl, row_idx, in_thead, last_tag
    HAVING max(tag) IN ('td', 'th')
), extents AS (
    SELECT capture_id, tbl, max(pos) AS last_pos, max(row_idx) AS last_row,
           bool_or(tag = 'thead') AS has_thead,
           regexp_matches(arg_min(token, pos), '(?i)display\s*:\s*none') AS is_hidden
    FROM placed
    GROUP BY ALL
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY tbl) - 1 AS table_idx
    FROM extents t
    SEMI JOIN (FROM cells WHERE text IS NOT NULL) USING (capture_id, tbl)
    WHERE NOT EXISTS (FROM extents h WHERE h.capture_id = t.capture_id AND h.is_hidden
                                       AND t.tbl BETWEEN h.tbl AND h.last_pos)
), header_flags AS (
    SELECT capture_id, tbl, row_idx, bool_or(in_thead) AS in_thead,
           bool_and(bool_and(kind = 'th')) OVER (PARTITION BY capture_id, tbl ORDER BY row_idx) AS leads
    FROM cells
    GROUP BY capture_id, tbl, row_idx
), tall_cells AS MATERIALIZED (
    FROM cells SEMI JOIN (FROM cells WHERE down > 1) USING (capture_id, tbl)
), tall_starts(capture_id, tbl, cell_no, first_col, taken) AS (
    SELECT DISTINCT capture_id, tbl, 0::BIGINT, 0::BIGINT, []::BIGINT[][] FROM tall_cells
    UNION ALL
    SELECT capture_id, tbl, cell_no, free,
           taken || flatten([[[y, x] FOR x IN range(free, free + wide)] FOR y IN range(row_idx, row_idx + down)])
    FROM (SELECT c.*, s.taken,
                 [x FOR x IN range(len(s.taken) + 1) IF NOT list_contains(s.taken, [c.row_idx, x])][1] AS free
          FROM tall_starts s
          JOIN tall_cells c ON (c.capture_id, c.tbl, c.cell_no) = (s.capture_id, s.tbl, s.cell_no + 1))
), started AS (
    SELECT c.*, coalesce(first_col, sum(wide) OVER (PARTITION BY capture_id, tbl, row_idx ORDER BY cell_no)
                                    - wide)::BIGINT AS first_col
    FROM cells c
    LEFT JOIN tall_starts USING (capture_id, tbl, cell_no)
), places AS (
    SELECT capture_id, tbl, text, col_idx, unnest(range(row_idx, row_idx + down)) AS row_idx
    FROM (SELECT *, unnest(range(first_col, first_col + wide)) AS col_idx FROM started)
)
SELECT capture_id, table_idx::INT AS table_idx, row_idx::INT AS row_idx, col_idx::INT AS col_idx,
       coalesce(CASE WHEN has_thead THEN in_thead ELSE leads END, false) AS is_header, text
FROM places
JOIN shown USING (capture_id, tbl)
LEFT JOIN header_flags USING (capture_id, tbl, row_idx)
WHERE row_idx <= last_row
