-- Per movie id: observations at any rank, and popularity at the first and latest fetch.
WITH r AS (
    SELECT DISTINCT ON (pos, attempt) pos, attempt, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM search_responses WHERE error IS NULL
),
h AS (
    SELECT pos, fetched_at, json_extract(body, '$.results[*]') AS hits FROM r
    WHERE body IS NOT NULL AND json_type(body, '$.results') = 'ARRAY'
),
o AS (
    SELECT pos, fetched_at, i AS rk, CAST(json_extract(hits[i], '$.id') AS BIGINT) AS tmdb_id,
           CAST(json_extract(hits[i], '$.popularity') AS DOUBLE) AS pop
    FROM (SELECT pos, fetched_at, hits, generate_subscripts(hits, 1) AS i FROM h)
)
SELECT tmdb_id, COUNT(*) AS observations, MIN(fetched_at) AS first_fetched, MAX(fetched_at) AS last_fetched,
       arg_min(pop, (epoch_us(fetched_at), -pos, rk)) AS first_popularity,
       arg_max(pop, (epoch_us(fetched_at), pos, -rk)) AS last_popularity
FROM o WHERE tmdb_id IS NOT NULL AND pop IS NOT NULL GROUP BY tmdb_id
