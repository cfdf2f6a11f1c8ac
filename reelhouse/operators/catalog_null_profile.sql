-- NULL and empty counts per catalog column.
WITH t AS (SELECT COUNT(*) AS total FROM movies)
SELECT c.column_name, c.nulls, c.empties, t.total FROM t, (
    SELECT 'tmdb_id' AS column_name, COUNT(*) FILTER (WHERE tmdb_id IS NULL) AS nulls, 0 AS empties FROM movies
    UNION ALL SELECT 'title', COUNT(*) FILTER (WHERE title IS NULL), COUNT(*) FILTER (WHERE title = '') FROM movies
    UNION ALL SELECT 'release_date', COUNT(*) FILTER (WHERE release_date IS NULL), COUNT(*) FILTER (WHERE release_date = '') FROM movies
    UNION ALL SELECT 'overview', COUNT(*) FILTER (WHERE overview IS NULL), COUNT(*) FILTER (WHERE overview = '') FROM movies
    UNION ALL SELECT 'genre_ids', COUNT(*) FILTER (WHERE genre_ids IS NULL), COUNT(*) FILTER (WHERE len(genre_ids) = 0) FROM movies
    UNION ALL SELECT 'tmdb_rating', COUNT(*) FILTER (WHERE tmdb_rating IS NULL), 0 FROM movies
    UNION ALL SELECT 'tmdb_vote_count', COUNT(*) FILTER (WHERE tmdb_vote_count IS NULL), 0 FROM movies
    UNION ALL SELECT 'tmdb_popularity', COUNT(*) FILTER (WHERE tmdb_popularity IS NULL), 0 FROM movies
    UNION ALL SELECT 'imdb_id', COUNT(*) FILTER (WHERE imdb_id IS NULL), COUNT(*) FILTER (WHERE imdb_id = '') FROM movies
    UNION ALL SELECT 'omdb_rating', COUNT(*) FILTER (WHERE omdb_rating IS NULL), 0 FROM movies
    UNION ALL SELECT 'omdb_vote_count', COUNT(*) FILTER (WHERE omdb_vote_count IS NULL), 0 FROM movies
) c
