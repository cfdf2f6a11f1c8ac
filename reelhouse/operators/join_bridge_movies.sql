-- Bridge pairs joined back to their movie for its rating and popularity.
SELECT b.tmdb_id, b.genre_id, m.omdb_rating, m.tmdb_popularity
FROM (SELECT tmdb_id, unnest(genre_ids) AS genre_id FROM movies) b
JOIN movies m ON m.tmdb_id = b.tmdb_id
