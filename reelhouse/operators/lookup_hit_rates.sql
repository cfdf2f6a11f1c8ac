-- Per watch list: positions with a valid search hit, a rating find, both, and the hit rate.
WITH sr AS (
    SELECT DISTINCT pos, query_title, attempt, fetched_at, error,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM search_responses WHERE error IS NULL
),
sc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn FROM sr)
    WHERE rn = 1 AND body IS NOT NULL AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
),
hits AS (
    SELECT pos, query_title, CAST(json_extract(body, '$.results[0].id') AS BIGINT) AS tmdb_id,
           json_extract_string(body, '$.results[0].title') AS hit_title
    FROM sc
),
rr AS (
    SELECT DISTINCT pos, attempt, fetched_at, error,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM rating_responses WHERE error IS NULL
),
finds AS (
    SELECT pos, json_extract_string(body, '$.Title') AS title FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn FROM rr)
    WHERE rn = 1 AND body IS NOT NULL AND json_extract_string(body, '$.Response') IS DISTINCT FROM 'False'
),
valid AS (SELECT pos FROM hits WHERE tmdb_id IS NOT NULL AND hit_title IS NOT NULL),
j AS (
    SELECT t.list_name, v.pos IS NOT NULL AS hit, f.pos IS NOT NULL AS find
    FROM title_requests t LEFT JOIN valid v ON v.pos = t.pos LEFT JOIN finds f ON f.pos = t.pos
)
SELECT list_name, COUNT(*) AS requests, COUNT(*) FILTER (WHERE hit) AS search_hits,
       COUNT(*) FILTER (WHERE find) AS rating_finds, COUNT(*) FILTER (WHERE hit AND find) AS both,
       CAST(COUNT(*) FILTER (WHERE hit) AS DOUBLE) / COUNT(*) AS hit_rate
FROM j GROUP BY list_name
