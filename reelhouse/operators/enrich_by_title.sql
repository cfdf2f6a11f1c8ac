-- The catalog with the highest-position usable rating per exact title applied.
WITH rr AS (
    SELECT DISTINCT pos, attempt, fetched_at, error,
           CASE WHEN coalesce(json_valid(body), false) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM rating_responses WHERE error IS NULL
),
rc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
        FROM rr) WHERE rn = 1
      AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.Response') IS DISTINCT FROM 'False'
),
ratings AS (
    SELECT pos, json_extract_string(body, '$.Title') AS title, json_extract_string(body, '$.imdbID') AS imdb_id,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.imdbRating'), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(json_extract_string(body, '$.imdbRating') AS DOUBLE) END AS omdb_rating,
           CASE WHEN regexp_full_match(replace(json_extract_string(body, '$.imdbVotes'), ',', ''), '-?[0-9]+')
                THEN TRY_CAST(replace(json_extract_string(body, '$.imdbVotes'), ',', '') AS BIGINT) END AS omdb_vote_count
    FROM rc WHERE json_extract_string(body, '$.Title') IS NOT NULL 
),
rating_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY pos DESC) AS rn FROM ratings) WHERE rn = 1
)
SELECT m.tmdb_id, m.title, m.release_date, m.overview, m.genre_ids, m.tmdb_rating, m.tmdb_vote_count, m.tmdb_popularity,
       CASE WHEN w.title IS NOT NULL THEN w.imdb_id ELSE m.imdb_id END AS imdb_id,
       CASE WHEN w.title IS NOT NULL THEN w.omdb_rating ELSE m.omdb_rating END AS omdb_rating,
       CASE WHEN w.title IS NOT NULL THEN w.omdb_vote_count ELSE m.omdb_vote_count END AS omdb_vote_count
FROM movies m LEFT JOIN rating_win w ON w.title = m.title
