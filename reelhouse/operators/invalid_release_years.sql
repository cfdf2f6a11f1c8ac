-- Year parts that are not exactly four ASCII digits.
SELECT split_part(release_date, '-', 1) AS year, COUNT(*) AS movies, MIN(tmdb_id) AS example_id
FROM movies
WHERE release_date IS NOT NULL AND NOT regexp_full_match(split_part(release_date, '-', 1), '[0-9]{4}')
GROUP BY 1
