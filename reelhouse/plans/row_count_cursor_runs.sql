-- Runs of the legacy rule that starts each run at the catalog's row count, from an empty catalog.
WITH RECURSIVE hr AS (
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
first_seen AS (SELECT tmdb_id, MIN(pos) AS first_pos FROM valid_hits GROUP BY tmdb_id),
total AS (SELECT coalesce(MAX(pos) + 1, 0) AS n FROM title_requests),
prefix AS (
    SELECT e.range AS e, COUNT(f.tmdb_id) AS rows
    FROM range(0, (SELECT n FROM total) + 1) e LEFT JOIN first_seen f ON f.first_pos < e.range
    GROUP BY e.range
),
runs(run, start, rows_after) AS (
    SELECT 1, 0, p.rows FROM prefix p, total t WHERE t.n > 0 AND p.e = least(25, t.n)
    UNION ALL
    SELECT r.run + 1, r.rows_after, p.rows
    FROM runs r, total t, prefix p
    WHERE r.rows_after < t.n AND r.rows_after <> r.start AND p.e = least(r.rows_after + 25, t.n)
)
SELECT CAST(run AS BIGINT) AS run, CAST(start AS BIGINT) AS start, CAST(rows_after AS BIGINT) AS rows_after FROM runs
