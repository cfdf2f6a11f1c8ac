-- Positions whose first hit's title differs from the request after normalisation.
WITH sr AS (
    SELECT DISTINCT pos, query_title, attempt, fetched_at, error,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM search_responses WHERE error IS NULL
),
sc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn FROM sr)
    WHERE rn = 1 AND body IS NOT NULL AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
),
hits AS (
    SELECT pos, query_title, CAST(json_extract(body, '$.results[0].id') AS BIGINT) AS tmdb_id,
           json_extract_string(body, '$.results[0].title') AS hit_title
    FROM sc
)
SELECT pos, query_title, hit_title, tmdb_id FROM hits
WHERE hit_title IS NOT NULL AND (query_title IS NULL
   OR nfc_normalize(trim(regexp_replace(lower(nfc_normalize(query_title)), '\s+', ' ', 'g')))
      <> nfc_normalize(trim(regexp_replace(lower(nfc_normalize(hit_title)), '\s+', ' ', 'g'))))
