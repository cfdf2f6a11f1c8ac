-- Per genre name: pairs, distinct movies, half-up means of rating and popularity.
WITH pairs AS (
    SELECT p.tmdb_id, p.omdb_rating, p.tmdb_popularity, g.genre_name
    FROM (SELECT tmdb_id, omdb_rating, tmdb_popularity, unnest(genre_ids) AS genre_id FROM movies) p
    JOIN genres g ON g.genre_id = p.genre_id
    WHERE g.genre_name IS NOT NULL
), sums AS (
    SELECT genre_name, COUNT(*) AS pairs, COUNT(DISTINCT tmdb_id) AS movies,
           CAST(SUM(CAST(omdb_rating AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS rs, COUNT(omdb_rating) AS rn,
           CAST(SUM(CAST(tmdb_popularity AS DECIMAL(22, 6))) * 1000000 AS HUGEINT) AS ps, COUNT(tmdb_popularity) AS pn
    FROM pairs GROUP BY genre_name
)
SELECT genre_name, pairs, movies,
       CASE WHEN rn > 0 THEN CAST((200 * rs + 1000000 * rn) // (2000000 * rn) AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN pn > 0 THEN CAST((200 * ps + 1000000 * pn) // (2000000 * pn) AS DOUBLE) / 100 END AS avg_popularity
FROM sums
