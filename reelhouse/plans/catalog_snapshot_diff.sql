-- Each id the search batch touches: inserted, replaced or unchanged, and whether a rating is lost.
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
)
SELECT h.tmdb_id,
       CASE WHEN m.tmdb_id IS NULL THEN 'inserted'
            WHEN h.title IS NOT DISTINCT FROM m.title AND h.release_date IS NOT DISTINCT FROM m.release_date
             AND h.overview IS NOT DISTINCT FROM m.overview AND h.genre_ids IS NOT DISTINCT FROM m.genre_ids
             AND h.tmdb_rating IS NOT DISTINCT FROM m.tmdb_rating AND h.tmdb_vote_count IS NOT DISTINCT FROM m.tmdb_vote_count
             AND h.tmdb_popularity IS NOT DISTINCT FROM m.tmdb_popularity
             AND m.imdb_id IS NULL AND m.omdb_rating IS NULL AND m.omdb_vote_count IS NULL THEN 'unchanged'
            ELSE 'replaced' END AS change,
       coalesce(m.omdb_rating IS NOT NULL AND m.tmdb_id IS NOT NULL, false) AS rating_lost
FROM hit_win h LEFT JOIN movies m ON m.tmdb_id = h.tmdb_id
