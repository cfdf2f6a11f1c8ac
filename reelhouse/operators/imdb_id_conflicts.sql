-- Rating-source ids carried by two or more movies.
SELECT imdb_id, COUNT(*) AS movies, COUNT(DISTINCT title) AS titles
FROM movies WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING COUNT(*) >= 2
