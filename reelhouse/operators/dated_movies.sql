-- Movies with a usable release date and the year part of it.
SELECT tmdb_id, release_date, split_part(release_date, '-', 1) AS year
FROM movies
WHERE release_date IS NOT NULL AND release_date <> '' AND split_part(release_date, '-', 1) <> ''
