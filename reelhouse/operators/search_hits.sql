-- Typed first hit of each position's latest error-free search response.
WITH r AS (SELECT DISTINCT pos, attempt, fetched_at, body, error FROM search_responses WHERE error IS NULL),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
        FROM r) WHERE rn = 1
),
h AS (
    SELECT pos, json_extract(body, '$.results[0]') AS hit FROM c
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
)
SELECT pos,
       CAST(json_extract(hit, '$.id') AS BIGINT) AS tmdb_id,
       json_extract_string(hit, '$.title') AS title,
       json_extract_string(hit, '$.release_date') AS release_date,
       json_extract_string(hit, '$.overview') AS overview,
       coalesce(CAST(json_extract(hit, '$.genre_ids') AS INTEGER[]), CAST([] AS INTEGER[])) AS genre_ids,
       CAST(json_extract(hit, '$.vote_average') AS DOUBLE) AS tmdb_rating,
       CAST(json_extract(hit, '$.vote_count') AS BIGINT) AS tmdb_vote_count,
       CAST(json_extract(hit, '$.popularity') AS DOUBLE) AS tmdb_popularity
FROM h
