-- Positions per source with no error-free attempt whose body parses as JSON.
WITH raw AS (
    SELECT 'search' AS source, pos, attempt, fetched_at, body, error FROM search_responses
    UNION ALL
    SELECT 'rating', pos, attempt, fetched_at, body, error FROM rating_responses
),
s AS (
    SELECT source, pos,
           bool_or(error IS NULL AND coalesce(json_valid(body), false)) AS usable,
           bool_or(error IS NULL) AS any_ok,
           arg_max(error, (attempt, epoch_us(fetched_at))) FILTER (WHERE error IS NOT NULL) AS last_error
    FROM raw GROUP BY source, pos
),
t AS (SELECT src.source, r.pos, r.query_title FROM title_requests r, (VALUES ('search'), ('rating')) src(source))
SELECT t.source, t.pos, t.query_title,
       CASE WHEN s.pos IS NULL THEN 'never_fetched' WHEN NOT s.any_ok THEN 'all_failed' ELSE 'not_json' END AS reason,
       s.last_error
FROM t LEFT JOIN s ON s.source = t.source AND s.pos = t.pos
WHERE s.pos IS NULL OR NOT s.usable
