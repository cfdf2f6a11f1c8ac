-- Distinct exact titles with their position counts and range.
SELECT query_title, COUNT(*) AS positions, MIN(pos) AS first_pos, MAX(pos) AS last_pos
FROM title_requests WHERE query_title IS NOT NULL GROUP BY query_title
