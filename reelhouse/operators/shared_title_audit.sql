-- Titles held by two or more movies, ids ascending.
SELECT title, COUNT(*) AS movies, list_sort(list(tmdb_id)) AS tmdb_ids
FROM movies GROUP BY title HAVING COUNT(*) >= 2
