-- Number of catalog rows.
SELECT COUNT(*) AS rows FROM movies
