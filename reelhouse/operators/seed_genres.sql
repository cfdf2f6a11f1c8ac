-- The dimension with the 19 standard genres upserted.
WITH seed(genre_id, genre_name) AS (VALUES
    (12, 'Adventure'), (14, 'Fantasy'), (16, 'Animation'), (18, 'Drama'), (27, 'Horror'),
    (28, 'Action'), (35, 'Comedy'), (36, 'History'), (37, 'Western'), (53, 'Thriller'),
    (80, 'Crime'), (99, 'Documentary'), (878, 'Science Fiction'), (9648, 'Mystery'),
    (10402, 'Music'), (10749, 'Romance'), (10751, 'Family'), (10752, 'War'), (10770, 'TV Movie'))
SELECT genre_id, genre_name FROM genres WHERE genre_id NOT IN (SELECT genre_id FROM seed)
UNION ALL
SELECT CAST(genre_id AS INTEGER), genre_name FROM seed
