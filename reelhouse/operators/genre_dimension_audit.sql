-- Issues of the genre dimension against the standard genres and the catalog.
WITH seed(genre_id, std_name) AS (VALUES
    (12, 'Adventure'), (14, 'Fantasy'), (16, 'Animation'), (18, 'Drama'), (27, 'Horror'),
    (28, 'Action'), (35, 'Comedy'), (36, 'History'), (37, 'Western'), (53, 'Thriller'),
    (80, 'Crime'), (99, 'Documentary'), (878, 'Science Fiction'), (9648, 'Mystery'),
    (10402, 'Music'), (10749, 'Romance'), (10751, 'Family'), (10752, 'War'), (10770, 'TV Movie')),
used AS (SELECT DISTINCT unnest(genre_ids) AS genre_id FROM movies)
SELECT CAST(s.genre_id AS INTEGER) AS genre_id, 'missing_standard' AS issue, CAST(NULL AS VARCHAR) AS genre_name
FROM seed s WHERE s.genre_id NOT IN (SELECT genre_id FROM genres)
UNION ALL
SELECT g.genre_id, 'renamed_standard', g.genre_name
FROM genres g JOIN seed s ON s.genre_id = g.genre_id WHERE g.genre_name IS DISTINCT FROM s.std_name
UNION ALL
SELECT genre_id, 'null_name', genre_name FROM genres WHERE genre_name IS NULL
UNION ALL
SELECT genre_id, 'shared_name', genre_name FROM genres
WHERE genre_name IN (SELECT genre_name FROM genres WHERE genre_name IS NOT NULL GROUP BY genre_name HAVING COUNT(*) > 1)
UNION ALL
SELECT genre_id, 'unused', genre_name FROM genres
WHERE genre_id NOT IN (SELECT genre_id FROM used WHERE genre_id IS NOT NULL)
