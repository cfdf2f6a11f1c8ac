-- The three analyses of the current catalog as one ranked report.
WITH rating_sums AS (
    SELECT g.genre_name, CAST(SUM(CAST(m.v AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, COUNT(*) AS n
    FROM (SELECT omdb_rating AS v, unnest(genre_ids) AS genre_id FROM movies WHERE omdb_rating IS NOT NULL) m
    JOIN genres g ON g.genre_id = m.genre_id WHERE g.genre_name IS NOT NULL GROUP BY g.genre_name
),
popularity_sums AS (
    SELECT g.genre_name, CAST(SUM(CAST(m.v AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS s, COUNT(*) AS n
    FROM (SELECT tmdb_popularity AS v, unnest(genre_ids) AS genre_id FROM movies WHERE tmdb_popularity IS NOT NULL) m
    JOIN genres g ON g.genre_id = m.genre_id WHERE g.genre_name IS NOT NULL GROUP BY g.genre_name
),
years AS (
    SELECT split_part(release_date, '-', 1) AS year, COUNT(*) AS releases FROM movies
    WHERE release_date IS NOT NULL AND release_date <> '' AND split_part(release_date, '-', 1) <> ''
    GROUP BY 1
)
SELECT 'avg_rating_by_genre' AS section, CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n, genre_name) AS BIGINT) AS rank,
       genre_name AS label, CAST((200 * s + 1000000 * n) // (2000000 * n) AS DOUBLE) / 100 AS value
FROM rating_sums
UNION ALL
SELECT 'avg_popularity_by_genre', CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n, genre_name) AS BIGINT),
       genre_name, CAST((200 * s + 1000000 * n) // (2000000 * n) AS DOUBLE) / 100
FROM popularity_sums
UNION ALL
SELECT 'releases_per_year', CAST(row_number() OVER (ORDER BY year) AS BIGINT), year, CAST(releases AS DOUBLE)
FROM years
