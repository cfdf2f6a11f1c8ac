-- Per source and position: the attempt to use and the count of redelivered copies.
WITH raw AS (
    SELECT 'search' AS source, pos, attempt, fetched_at, body, error FROM search_responses
    UNION ALL
    SELECT 'rating', pos, attempt, fetched_at, body, error FROM rating_responses
),
r AS (SELECT DISTINCT * FROM raw),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, pos ORDER BY (error IS NULL) DESC,
                                 attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn,
           COUNT(DISTINCT attempt) OVER (PARTITION BY source, pos) AS attempts
    FROM r
),
n AS (SELECT source, pos, COUNT(*) AS rows FROM raw GROUP BY source, pos)
SELECT k.source, k.pos, k.attempt, k.fetched_at, k.body, k.error, n.rows - k.attempts AS duplicates
FROM ranked k JOIN n ON n.source = k.source AND n.pos = k.pos
WHERE k.rn = 1
