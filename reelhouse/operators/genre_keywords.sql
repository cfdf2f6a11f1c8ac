-- Per genre name, the ten words with the highest log-likelihood ratio against all movies that have an overview.
WITH told AS (SELECT tmdb_id, genre_ids, lower(nfc_normalize(overview)) AS text FROM movies WHERE overview <> ''),
words AS (SELECT DISTINCT tmdb_id, unnest(regexp_extract_all(text, '[\p{L}\p{M}]+')) AS word FROM told),
member AS (
    SELECT DISTINCT t.tmdb_id, g.genre_name FROM (SELECT tmdb_id, unnest(genre_ids) AS genre_id FROM told) t
    JOIN genres g USING (genre_id) WHERE g.genre_name IS NOT NULL
),
counts AS (
    SELECT m.genre_name, w.word, count(*)::DOUBLE AS a, any_value(g.n)::DOUBLE AS g, any_value(v.n)::DOUBLE AS w,
           (SELECT count(*) FROM told)::DOUBLE AS t
    FROM member m JOIN words w USING (tmdb_id)
    JOIN (SELECT genre_name, count(*) AS n FROM member GROUP BY genre_name) g USING (genre_name)
    JOIN (SELECT word, count(*) AS n FROM words GROUP BY word) v USING (word)
    GROUP BY m.genre_name, w.word
),
scored AS (
    SELECT genre_name, word, a::BIGINT AS movies,
           2 * (a * ln(a / (g * w / t))
                + CASE WHEN g > a THEN (g - a) * ln((g - a) / (g * (t - w) / t)) ELSE 0 END
                + CASE WHEN w > a THEN (w - a) * ln((w - a) / ((t - g) * w / t)) ELSE 0 END
                + CASE WHEN t - g - w + a > 0 THEN (t - g - w + a) * ln((t - g - w + a) / ((t - g) * (t - w) / t)) ELSE 0 END) AS score
    FROM counts WHERE a * t > g * w
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre_name ORDER BY score DESC, word) AS rank FROM scored)
SELECT genre_name, rank, word, movies, score FROM ranked WHERE rank <= 10
