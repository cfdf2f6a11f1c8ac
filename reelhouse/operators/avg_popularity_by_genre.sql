-- Mean popularity per genre name: one pair per genre-list element, exact decimal
-- sum, half-up rounding in integer micro-units, ranked by the unrounded mean.
WITH pairs AS (
    SELECT m.tmdb_popularity AS v, g.genre_name
    FROM (SELECT tmdb_id, tmdb_popularity, unnest(genre_ids) AS genre_id FROM movies
          WHERE tmdb_popularity IS NOT NULL) m
    JOIN genres g ON g.genre_id = m.genre_id
    WHERE g.genre_name IS NOT NULL
), sums AS (
    SELECT genre_name, CAST(SUM(CAST(v AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, COUNT(*) AS n
    FROM pairs GROUP BY genre_name
)
SELECT genre_name,
       CAST((2 * 100 * s + 1000000 * n) // (2 * 1000000 * n) AS DOUBLE) / 100 AS avg_popularity,
       CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n, genre_name) AS BIGINT) AS rank
FROM sums
