-- The catalog with every position's first valid search hit upserted by id (highest position wins).
WITH hr AS (
    SELECT DISTINCT pos, attempt, fetched_at, error,
           CASE WHEN coalesce(json_valid(body), false) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM search_responses WHERE error IS NULL
),
hc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
        FROM hr) WHERE rn = 1
      AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
),
hits AS (
    SELECT pos,
           CAST(json_extract(body, '$.results[0].id') AS BIGINT) AS tmdb_id,
           json_extract_string(body, '$.results[0].title') AS title,
           json_extract_string(body, '$.results[0].release_date') AS release_date,
           json_extract_string(body, '$.results[0].overview') AS overview,
           coalesce(CAST(json_extract(body, '$.results[0].genre_ids') AS INTEGER[]), CAST([] AS INTEGER[])) AS genre_ids,
           CAST(json_extract(body, '$.results[0].vote_average') AS DOUBLE) AS tmdb_rating,
           CAST(json_extract(body, '$.results[0].vote_count') AS BIGINT) AS tmdb_vote_count,
           CAST(json_extract(body, '$.results[0].popularity') AS DOUBLE) AS tmdb_popularity
    FROM hc
),
valid_hits AS (SELECT * FROM hits WHERE tmdb_id IS NOT NULL AND title IS NOT NULL ),
hit_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY pos DESC) AS rn FROM valid_hits) WHERE rn = 1
),
upserted AS (
    SELECT tmdb_id, title, release_date, overview, genre_ids, tmdb_rating, tmdb_vote_count, tmdb_popularity,
           CAST(NULL AS VARCHAR) AS imdb_id, CAST(NULL AS DOUBLE) AS omdb_rating, CAST(NULL AS BIGINT) AS omdb_vote_count
    FROM hit_win
    UNION ALL
    SELECT tmdb_id, title, release_date, overview, genre_ids, tmdb_rating, tmdb_vote_count, tmdb_popularity,
           imdb_id, omdb_rating, omdb_vote_count
    FROM movies WHERE tmdb_id NOT IN (SELECT tmdb_id FROM hit_win)
)
SELECT * FROM upserted
