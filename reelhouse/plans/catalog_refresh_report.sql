-- Ingest list positions 0..24, seed the standard genres, then report the three analyses.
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
valid_hits AS (SELECT * FROM hits WHERE tmdb_id IS NOT NULL AND title IS NOT NULL AND pos IN (SELECT pos FROM title_requests WHERE pos >= 0 AND pos < 25)),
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
    FROM rc WHERE json_extract_string(body, '$.Title') IS NOT NULL AND pos IN (SELECT pos FROM title_requests WHERE pos >= 0 AND pos < 25)
),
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
),
rating_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY pos DESC) AS rn FROM ratings) WHERE rn = 1
),
catalog AS (
    SELECT m.tmdb_id, m.title, m.release_date, m.overview, m.genre_ids, m.tmdb_rating, m.tmdb_vote_count, m.tmdb_popularity,
       CASE WHEN w.title IS NOT NULL THEN w.imdb_id ELSE m.imdb_id END AS imdb_id,
       CASE WHEN w.title IS NOT NULL THEN w.omdb_rating ELSE m.omdb_rating END AS omdb_rating,
       CASE WHEN w.title IS NOT NULL THEN w.omdb_vote_count ELSE m.omdb_vote_count END AS omdb_vote_count
FROM upserted m LEFT JOIN rating_win w ON w.title = m.title
),
seed(genre_id, genre_name) AS (VALUES
    (12, 'Adventure'), (14, 'Fantasy'), (16, 'Animation'), (18, 'Drama'), (27, 'Horror'),
    (28, 'Action'), (35, 'Comedy'), (36, 'History'), (37, 'Western'), (53, 'Thriller'),
    (80, 'Crime'), (99, 'Documentary'), (878, 'Science Fiction'), (9648, 'Mystery'),
    (10402, 'Music'), (10749, 'Romance'), (10751, 'Family'), (10752, 'War'), (10770, 'TV Movie')),
seeded AS (
    SELECT genre_id, genre_name FROM genres WHERE genre_id NOT IN (SELECT genre_id FROM seed)
    UNION ALL SELECT CAST(genre_id AS INTEGER), genre_name FROM seed
),
rating_sums AS (
    SELECT g.genre_name, CAST(SUM(CAST(m.v AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, COUNT(*) AS n
    FROM (SELECT omdb_rating AS v, unnest(genre_ids) AS genre_id FROM catalog WHERE omdb_rating IS NOT NULL) m
    JOIN seeded g ON g.genre_id = m.genre_id WHERE g.genre_name IS NOT NULL GROUP BY g.genre_name
),
popularity_sums AS (
    SELECT g.genre_name, CAST(SUM(CAST(m.v AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, COUNT(*) AS n
    FROM (SELECT tmdb_popularity AS v, unnest(genre_ids) AS genre_id FROM catalog WHERE tmdb_popularity IS NOT NULL) m
    JOIN seeded g ON g.genre_id = m.genre_id WHERE g.genre_name IS NOT NULL GROUP BY g.genre_name
),
years AS (
    SELECT split_part(release_date, '-', 1) AS year, COUNT(*) AS releases FROM catalog
    WHERE release_date IS NOT NULL AND release_date <> '' AND split_part(release_date, '-', 1) <> ''
    GROUP BY 1
)
SELECT 'avg_rating_by_genre' AS section, CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n, genre_name) AS BIGINT) AS rank,
       genre_name AS label, CAST((200 * s + 1000000 * n) // (2000000 * n) AS DOUBLE) / 100 AS value
FROM rating_sums
UNION ALL
SELECT 'avg_popularity_by_genre', CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n, genre_name) AS BIGINT),
       genre_name, CAST((200 * s + 1000000 * n) // (2000000 * n) AS DOUBLE) / 100
FROM popularity_sums
UNION ALL
SELECT 'releases_per_year', CAST(row_number() OVER (ORDER BY year) AS BIGINT), year, CAST(releases AS DOUBLE)
FROM years
