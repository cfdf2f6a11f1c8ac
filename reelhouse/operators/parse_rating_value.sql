-- Each distinct raw rating text with the number it denotes, over readable error-free rating bodies.
WITH r AS (SELECT DISTINCT ON (pos, attempt) pos, attempt, body FROM rating_responses WHERE error IS NULL),
v AS (
    SELECT json_extract_string(body, '$.imdbRating') AS raw_rating FROM r
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
)
SELECT raw_rating, CASE WHEN regexp_full_match(raw_rating, '-?[0-9]+(\.[0-9]+)?') THEN CAST(raw_rating AS DOUBLE) END AS omdb_rating, COUNT(*) AS rows FROM v GROUP BY raw_rating
