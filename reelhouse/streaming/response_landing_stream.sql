-- The attempt to use per source and position over both response tables.
WITH raw AS (
    SELECT DISTINCT 'search' AS source, pos, attempt, fetched_at, body, error FROM search_responses
    UNION ALL
    SELECT DISTINCT 'rating', pos, attempt, fetched_at, body, error FROM rating_responses
)
SELECT source, pos, attempt, fetched_at, body, error FROM (
    SELECT *, row_number() OVER (PARTITION BY source, pos ORDER BY (error IS NULL) DESC,
                                 attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
    FROM raw) WHERE rn = 1
