-- Positions where readable title files and the title table disagree.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, first_pos, body FROM title_lists),
p AS (
    SELECT first_pos,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS arr
    FROM f
),
good AS (
    SELECT first_pos, json_extract_string(arr, '$[*]') AS titles FROM p
    WHERE arr IS NOT NULL
      AND len(list_filter(json_extract(arr, '$[*]'), lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))) = 0
),
fp AS (
    SELECT CAST(first_pos + i - 1 AS BIGINT) AS pos, titles[i] AS file_title
    FROM (SELECT first_pos, titles, generate_subscripts(titles, 1) AS i FROM good)
)
SELECT coalesce(fp.pos, t.pos) AS pos,
       CASE WHEN t.pos IS NULL THEN 'file_only' WHEN fp.pos IS NULL THEN 'table_only' ELSE 'different' END AS status,
       fp.file_title, t.query_title AS table_title
FROM fp FULL OUTER JOIN title_requests t ON t.pos = fp.pos
WHERE t.pos IS NULL OR fp.pos IS NULL OR fp.file_title IS DISTINCT FROM t.query_title
