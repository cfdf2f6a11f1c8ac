-- For every week with observations, each movie's latest one by its end, averaged per genre name.
WITH r AS (
    SELECT DISTINCT pos, attempt, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM search_responses WHERE error IS NULL
),
h AS (
    SELECT pos, attempt, fetched_at, json_extract(body, '$.results[*]') AS hits FROM r
    WHERE body IS NOT NULL AND json_type(body, '$.results') = 'ARRAY'
),
o AS (
    SELECT pos, attempt, fetched_at, i, CAST(json_extract(hits[i], '$.id') AS BIGINT) AS tmdb_id,
           CAST(json_extract(hits[i], '$.popularity') AS DOUBLE) AS popularity,
           CAST(json_extract(hits[i], '$.genre_ids') AS INTEGER[]) AS genre_ids
    FROM (SELECT *, generate_subscripts(hits, 1) AS i FROM h)
),
seen AS (
    SELECT *, CAST(date_trunc('week', fetched_at) AS DATE) AS week FROM o WHERE tmdb_id IS NOT NULL AND popularity IS NOT NULL
),
weeks AS (SELECT DISTINCT week FROM seen),
latest AS (
    SELECT w.week, s.tmdb_id, s.popularity, s.genre_ids FROM weeks w JOIN seen s ON s.week <= w.week
    QUALIFY row_number() OVER (PARTITION BY w.week, s.tmdb_id ORDER BY fetched_at DESC, pos DESC, attempt DESC, i) = 1
),
named AS (
    SELECT l.week, g.genre_name, l.tmdb_id, l.popularity
    FROM (SELECT week, tmdb_id, popularity, unnest(genre_ids) AS genre_id FROM latest) l JOIN genres g USING (genre_id)
    WHERE g.genre_name IS NOT NULL
),
sums AS (
    SELECT week, genre_name, count(DISTINCT tmdb_id) AS movies, count(*) AS n,
           CAST(sum(CAST(popularity AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s
    FROM named GROUP BY week, genre_name
)
SELECT week, genre_name, movies, CAST((2 * 100 * s + 1000000 * n) // (2 * 1000000 * n) AS DOUBLE) / 100 AS avg_popularity FROM sums
