-- Per watch list: the last hit of each movie, the last rating of its title from then on, and three analyses.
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
batches AS (
    SELECT pos, list_name, (row_number() OVER (PARTITION BY list_name ORDER BY pos) - 1) // 25 AS batch FROM title_requests
),
hit_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY list_name, tmdb_id ORDER BY pos DESC) AS rn
                   FROM valid_hits JOIN batches USING (pos)) WHERE rn = 1
),
rating_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY list_name, title ORDER BY pos DESC) AS rn
                   FROM ratings JOIN batches USING (pos)) WHERE rn = 1
),
catalogs AS (
    SELECT h.list_name, h.tmdb_id, h.release_date, h.genre_ids, h.tmdb_popularity, r.omdb_rating
    FROM hit_win h LEFT JOIN rating_win r
      ON r.list_name IS NOT DISTINCT FROM h.list_name AND r.title = h.title AND r.batch >= h.batch
),
measured AS (
    SELECT c.list_name, g.genre_name AS label, c.omdb_rating, c.tmdb_popularity
    FROM (SELECT list_name, omdb_rating, tmdb_popularity, unnest(genre_ids) AS genre_id FROM catalogs) c
    JOIN genres g USING (genre_id) WHERE g.genre_name IS NOT NULL
),
sums AS (
    SELECT list_name, 'avg_rating_by_genre' AS section, label, CAST(sum(CAST(omdb_rating AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, count(*) AS n
    FROM measured WHERE omdb_rating IS NOT NULL GROUP BY list_name, label
    UNION ALL
    SELECT list_name, 'avg_popularity_by_genre', label, CAST(sum(CAST(tmdb_popularity AS DECIMAL(22, 6))) * 1000000 AS HUGEINT), count(*)
    FROM measured WHERE tmdb_popularity IS NOT NULL GROUP BY list_name, label
)
SELECT list_name, section, label, CAST((2 * 100 * s + 1000000 * n) // (2 * 1000000 * n) AS DOUBLE) / 100 AS value FROM sums
UNION ALL
SELECT list_name, 'releases_per_year', split_part(release_date, '-', 1) AS label, CAST(count(*) AS DOUBLE)
FROM catalogs WHERE split_part(release_date, '-', 1) <> '' GROUP BY ALL
