-- Movie-genre pairs named by the dimension; unknown ids drop out.
SELECT p.tmdb_id, p.genre_id, g.genre_name
FROM (SELECT tmdb_id, unnest(genre_ids) AS genre_id FROM movies) p
JOIN genres g ON g.genre_id = p.genre_id
