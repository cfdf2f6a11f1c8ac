-- The catalog after applying each readable title file as one batch, in arrival order
-- (ties by file id), in closed form: per id the hit of the latest (file order, pos) wins;
-- per title the latest rating applies unless the movie's winning hit came in a later file.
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
valid_hits AS (SELECT * FROM hits WHERE tmdb_id IS NOT NULL AND title IS NOT NULL),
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
    FROM rc WHERE json_extract_string(body, '$.Title') IS NOT NULL
),
f AS (SELECT DISTINCT ON (file_id) file_id, first_pos, arrived_at, body FROM title_lists),
p AS (
    SELECT file_id, first_pos, arrived_at,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS arr
    FROM f
),
good AS (
    SELECT file_id, first_pos, json_array_length(arr) AS n,
           row_number() OVER (ORDER BY arrived_at, file_id) AS b
    FROM p
    WHERE arr IS NOT NULL
      AND len(list_filter(json_extract(arr, '$[*]'), lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))) = 0
),
hb AS (SELECT h.*, g.b FROM valid_hits h JOIN good g ON h.pos >= g.first_pos AND h.pos < g.first_pos + g.n),
rb AS (SELECT r.*, g.b FROM ratings r JOIN good g ON r.pos >= g.first_pos AND r.pos < g.first_pos + g.n),
hit_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY b DESC, pos DESC) AS rn FROM hb) WHERE rn = 1
),
base AS (
    SELECT tmdb_id, title, release_date, overview, genre_ids, tmdb_rating, tmdb_vote_count, tmdb_popularity,
           CAST(NULL AS VARCHAR) AS imdb_id, CAST(NULL AS DOUBLE) AS omdb_rating, CAST(NULL AS BIGINT) AS omdb_vote_count,
           b AS batch
    FROM hit_win
    UNION ALL
    SELECT tmdb_id, title, release_date, overview, genre_ids, tmdb_rating, tmdb_vote_count, tmdb_popularity,
           imdb_id, omdb_rating, omdb_vote_count, -1
    FROM movies WHERE tmdb_id NOT IN (SELECT tmdb_id FROM hit_win)
),
rating_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY b DESC, pos DESC) AS rn FROM rb) WHERE rn = 1
)
SELECT m.tmdb_id, m.title, m.release_date, m.overview, m.genre_ids, m.tmdb_rating, m.tmdb_vote_count, m.tmdb_popularity,
       CASE WHEN w.b >= m.batch THEN w.imdb_id ELSE m.imdb_id END AS imdb_id,
       CASE WHEN w.b >= m.batch THEN w.omdb_rating ELSE m.omdb_rating END AS omdb_rating,
       CASE WHEN w.b >= m.batch THEN w.omdb_vote_count ELSE m.omdb_vote_count END AS omdb_vote_count
FROM base m LEFT JOIN rating_win w ON w.title = m.title
