-- Rated movies targeted by valid first search hits, with hit count and last position.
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
t AS (SELECT tmdb_id, COUNT(*) AS hits, MAX(pos) AS last_pos FROM hits
      WHERE tmdb_id IS NOT NULL AND hit_title IS NOT NULL GROUP BY tmdb_id)
SELECT m.tmdb_id, m.omdb_rating AS old_rating, t.hits, t.last_pos
FROM movies m JOIN t ON t.tmdb_id = m.tmdb_id WHERE m.omdb_rating IS NOT NULL
