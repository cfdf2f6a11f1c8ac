-- Movies per (genre name, year); a movie counts once per distinct genre name.
WITH dated AS (
    SELECT tmdb_id, genre_ids, split_part(release_date, '-', 1) AS year FROM movies
    WHERE release_date IS NOT NULL AND release_date <> '' AND split_part(release_date, '-', 1) <> ''
), named AS (
    SELECT DISTINCT d.tmdb_id, d.year, g.genre_name
    FROM (SELECT tmdb_id, year, unnest(genre_ids) AS genre_id FROM dated) d
    JOIN genres g ON g.genre_id = d.genre_id
    WHERE g.genre_name IS NOT NULL
)
SELECT genre_name, year, COUNT(*) AS releases FROM named GROUP BY genre_name, year
