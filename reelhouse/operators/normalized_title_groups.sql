-- Titles grouped by NFC, lower case, trimmed, white space collapsed.
WITH n AS (
    SELECT query_title, nfc_normalize(trim(regexp_replace(lower(nfc_normalize(query_title)), '\s+', ' ', 'g'))) AS norm_title
    FROM title_requests WHERE query_title IS NOT NULL
)
SELECT norm_title, COUNT(*) AS positions, COUNT(DISTINCT query_title) AS variants
FROM n WHERE norm_title <> '' GROUP BY norm_title
