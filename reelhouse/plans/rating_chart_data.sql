-- Rows behind the rating heat map, ranked by the unrounded mean.
SELECT rank, genre_name AS "Genre", avg_rating AS "Average Rating" FROM (
WITH pairs AS (
    SELECT m.omdb_rating AS v, g.genre_name
    FROM (SELECT tmdb_id, omdb_rating, unnest(genre_ids) AS genre_id FROM movies
          WHERE omdb_rating IS NOT NULL) m
    JOIN genres g ON g.genre_id = m.genre_id
    WHERE g.genre_name IS NOT NULL
), sums AS (
    SELECT genre_name, CAST(SUM(CAST(v AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, COUNT(*) AS n
    FROM pairs GROUP BY genre_name
)
SELECT genre_name,
       CAST((2 * 100 * s + 1000000 * n) // (2 * 1000000 * n) AS DOUBLE) / 100 AS avg_rating,
       CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n, genre_name) AS BIGINT) AS rank
FROM sums
)
