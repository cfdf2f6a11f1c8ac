-- Movies carrying a rating, with the rating as value.
SELECT tmdb_id, genre_ids, omdb_rating AS value FROM movies WHERE omdb_rating IS NOT NULL
