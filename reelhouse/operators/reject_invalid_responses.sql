-- Responses that cannot enter the catalog, with the first reason that applies.
WITH raw AS (
    SELECT 'search' AS source, pos, query_title, attempt, fetched_at, body, error FROM search_responses
    UNION ALL
    SELECT 'rating', pos, query_title, attempt, fetched_at, body, error FROM rating_responses
),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, pos ORDER BY (error IS NULL) DESC,
                                     attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM raw)) WHERE rn = 1
),
o AS (
    SELECT source, pos, query_title,
        CASE WHEN error IS NOT NULL THEN 'fetch_failed'
             WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
             WHEN source = 'rating' AND json_extract_string(body, '$.Response') IS NOT DISTINCT FROM 'False' THEN 'miss'
             WHEN source = 'rating' THEN 'found'
             WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.results') = 0 THEN 'no_results'
             WHEN json_type(body, '$.results[0].id') IS NULL OR json_type(body, '$.results[0].id') = 'NULL' THEN 'missing_id'
             WHEN json_type(body, '$.results[0].title') IS NULL OR json_type(body, '$.results[0].title') = 'NULL' THEN 'missing_title'
             ELSE 'hit' END AS outcome
    FROM c
)
SELECT source, pos, query_title, outcome AS reject_reason FROM o WHERE outcome IN ('fetch_failed', 'not_json', 'missing_id', 'missing_title')
