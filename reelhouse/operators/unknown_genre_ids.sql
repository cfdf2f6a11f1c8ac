-- Genre ids used by movies but absent from the dimension.
WITH p AS (SELECT tmdb_id, unnest(genre_ids) AS genre_id FROM movies)
SELECT CAST(genre_id AS INTEGER) AS genre_id, COUNT(*) AS uses, COUNT(DISTINCT tmdb_id) AS movies
FROM p WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres)
GROUP BY genre_id
