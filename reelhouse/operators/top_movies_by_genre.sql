SELECT genre_name, rank, tmdb_id, title, omdb_rating, omdb_vote_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY genre_name ORDER BY omdb_rating DESC, omdb_vote_count DESC NULLS LAST, tmdb_id) AS rank
    FROM (
        SELECT DISTINCT g.genre_name, m.tmdb_id, m.title, m.omdb_rating, m.omdb_vote_count
        FROM (SELECT *, unnest(genre_ids) AS genre_id FROM movies) m JOIN genres g ON g.genre_id = m.genre_id
        WHERE g.genre_name IS NOT NULL AND m.omdb_rating IS NOT NULL AND NOT isnan(m.omdb_rating)
    )
)
WHERE rank <= 10
