-- The position that last wrote each movie, and that of its title's last rating unless a later batch wrote the movie again.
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
valid_hits AS (SELECT * FROM hits WHERE tmdb_id IS NOT NULL AND title IS NOT NULL AND pos IN (SELECT pos FROM title_requests)),
rr AS (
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
    FROM rc WHERE json_extract_string(body, '$.Title') IS NOT NULL AND pos IN (SELECT pos FROM title_requests)
),
hit_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY pos DESC) AS rn FROM valid_hits) WHERE rn = 1
),
rating_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY pos DESC) AS rn FROM ratings) WHERE rn = 1
),
catalog AS (
    SELECT tmdb_id, title, pos AS search_pos FROM hit_win
    UNION ALL
    SELECT tmdb_id, title, NULL FROM movies WHERE tmdb_id NOT IN (SELECT tmdb_id FROM hit_win)
),
traced AS (
    SELECT c.tmdb_id, c.title, c.search_pos, CASE WHEN c.search_pos IS NULL OR r.pos // 25 >= c.search_pos // 25 THEN r.pos END AS rating_pos
    FROM catalog c LEFT JOIN rating_win r USING (title)
)
SELECT t.tmdb_id, t.title, t.search_pos, s.query_title AS search_query, t.rating_pos, r.query_title AS rating_query
FROM traced t LEFT JOIN title_requests s ON s.pos = t.search_pos LEFT JOIN title_requests r ON r.pos = t.rating_pos
