-- The text round trip gives back each list exactly.
SELECT tmdb_id, genre_ids FROM movies
