-- Movies whose genre list is NULL (missing) or empty.
SELECT tmdb_id, CASE WHEN genre_ids IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM movies WHERE genre_ids IS NULL OR len(genre_ids) = 0
