-- One row per genre-list element, repeats and NULL elements kept.
SELECT tmdb_id, CAST(unnest(genre_ids) AS INTEGER) AS genre_id FROM movies
