-- How each position's chosen search response reads.
WITH r AS (SELECT DISTINCT pos, attempt, fetched_at, body, error FROM search_responses),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY (error IS NULL) DESC,
                                     attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
        FROM r) WHERE rn = 1
),
k AS (
    SELECT pos,
        CASE WHEN error IS NOT NULL THEN 'failed'
             WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
             WHEN json_type(body, '$.results') IS NULL THEN 'no_results_key'
             WHEN json_type(body, '$.results') = 'NULL' THEN 'null_results'
             WHEN json_array_length(body, '$.results') = 0 THEN 'empty_results'
             ELSE 'hits' END AS kind,
        body
    FROM c
)
SELECT pos, kind,
       CASE WHEN kind IN ('hits', 'empty_results') THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
FROM k
