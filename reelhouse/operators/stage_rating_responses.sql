-- Every list position with its chosen raw rating response: the latest
-- error-free attempt, else the latest attempt; attempts counts distinct attempts.
WITH r AS (SELECT DISTINCT pos, attempt, fetched_at, body, error FROM rating_responses),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pos ORDER BY (error IS NULL) DESC,
                                 attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn,
           COUNT(DISTINCT attempt) OVER (PARTITION BY pos) AS attempts
    FROM r
)
SELECT t.pos, t.query_title, c.body, c.error, CAST(coalesce(c.attempts, 0) AS BIGINT) AS attempts
FROM title_requests t LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) c ON c.pos = t.pos
