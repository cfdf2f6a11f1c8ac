-- Response attempts fetched more than 24 hours after the request.
WITH r AS (
    SELECT DISTINCT 'search' AS source, pos, attempt, fetched_at FROM search_responses
    UNION
    SELECT DISTINCT 'rating', pos, attempt, fetched_at FROM rating_responses
)
SELECT r.source, r.pos, r.attempt,
       CAST(floor((epoch_us(r.fetched_at) - epoch_us(t.requested_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM r JOIN title_requests t ON t.pos = r.pos
WHERE epoch_us(r.fetched_at) - epoch_us(t.requested_at) > 24 * 3600 * CAST(1000000 AS BIGINT)
