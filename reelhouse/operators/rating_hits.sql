-- Typed rating fields of each position's latest error-free, readable, non-miss rating response.
WITH r AS (SELECT DISTINCT pos, attempt, fetched_at, body, error FROM rating_responses WHERE error IS NULL),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
        FROM r) WHERE rn = 1
),
b AS (
    SELECT pos, json_extract_string(body, '$.Title') AS title, json_extract_string(body, '$.imdbID') AS imdb_id,
           json_extract_string(body, '$.imdbRating') AS raw_rating,
           replace(json_extract_string(body, '$.imdbVotes'), ',', '') AS votes
    FROM c
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.Response') IS DISTINCT FROM 'False'
)
SELECT pos, title, imdb_id,
       CASE WHEN regexp_full_match(raw_rating, '-?[0-9]+(\.[0-9]+)?') THEN CAST(raw_rating AS DOUBLE) END AS omdb_rating,
       CASE WHEN regexp_full_match(votes, '-?[0-9]+') THEN TRY_CAST(votes AS BIGINT) END AS omdb_vote_count
FROM b
