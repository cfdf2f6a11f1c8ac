-- One row per list position from each distinct readable title file (an array of strings or nulls).
WITH f AS (SELECT DISTINCT ON (file_id) file_id, first_pos, body FROM title_lists),
p AS (
    SELECT file_id, first_pos,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS arr
    FROM f
),
good AS (
    SELECT file_id, first_pos, json_extract_string(arr, '$[*]') AS titles FROM p
    WHERE arr IS NOT NULL
      AND len(list_filter(json_extract(arr, '$[*]'), lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))) = 0
)
SELECT CAST(first_pos + i - 1 AS BIGINT) AS pos, titles[i] AS query_title
FROM (SELECT first_pos, titles, generate_subscripts(titles, 1) AS i FROM good)
