-- The catalog with, per id, the first hit of the highest (pos, attempt) among all
-- error-free readable search rows applied as a whole-row replace.
WITH r AS (
    SELECT DISTINCT pos, attempt,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM search_responses WHERE error IS NULL
),
h AS (
    SELECT pos, attempt,
           CAST(json_extract(body, '$.results[0].id') AS BIGINT) AS tmdb_id,
           json_extract_string(body, '$.results[0].title') AS title,
           json_extract_string(body, '$.results[0].release_date') AS release_date,
           json_extract_string(body, '$.results[0].overview') AS overview,
           coalesce(CAST(json_extract(body, '$.results[0].genre_ids') AS INTEGER[]), CAST([] AS INTEGER[])) AS genre_ids,
           CAST(json_extract(body, '$.results[0].vote_average') AS DOUBLE) AS tmdb_rating,
           CAST(json_extract(body, '$.results[0].vote_count') AS BIGINT) AS tmdb_vote_count,
           CAST(json_extract(body, '$.results[0].popularity') AS DOUBLE) AS tmdb_popularity
    FROM r WHERE body IS NOT NULL AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
),
w AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY pos DESC, attempt DESC) AS rn
                   FROM h WHERE tmdb_id IS NOT NULL AND title IS NOT NULL) WHERE rn = 1
)
SELECT tmdb_id, title, release_date, overview, genre_ids, tmdb_rating, tmdb_vote_count, tmdb_popularity,
       CAST(NULL AS VARCHAR) AS imdb_id, CAST(NULL AS DOUBLE) AS omdb_rating, CAST(NULL AS BIGINT) AS omdb_vote_count
FROM w
UNION ALL
SELECT * FROM movies WHERE tmdb_id NOT IN (SELECT tmdb_id FROM w)
