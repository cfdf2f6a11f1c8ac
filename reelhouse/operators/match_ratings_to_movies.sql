-- Every answer that fits a movie, then the movies for which one id is left that fits no other.
WITH rr AS (
    SELECT DISTINCT pos, attempt, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM rating_responses WHERE error IS NULL
),
rc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn FROM rr)
    WHERE rn = 1 AND body IS NOT NULL AND json_extract_string(body, '$.Response') IS DISTINCT FROM 'False'
),
answers AS (
    SELECT pos, json_extract_string(body, '$.Title') AS title, json_extract_string(body, '$.Year') AS year,
           json_extract_string(body, '$.imdbID') AS imdb_id,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.imdbRating'), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(json_extract_string(body, '$.imdbRating') AS DOUBLE) END AS omdb_rating,
           CASE WHEN regexp_full_match(replace(json_extract_string(body, '$.imdbVotes'), ',', ''), '-?[0-9]+')
                THEN TRY_CAST(replace(json_extract_string(body, '$.imdbVotes'), ',', '') AS BIGINT) END AS omdb_vote_count
    FROM rc
),
fits AS (
    SELECT m.tmdb_id, a.pos, a.imdb_id, a.omdb_rating, a.omdb_vote_count
    FROM movies m JOIN answers a
      ON trim(regexp_replace(lower(nfc_normalize(m.title)), '\s+', ' ', 'g')) = trim(regexp_replace(lower(nfc_normalize(a.title)), '\s+', ' ', 'g'))
     AND split_part(m.release_date, '-', 1) = a.year AND regexp_full_match(a.year, '[0-9]{4}')
    WHERE a.imdb_id IS NOT NULL
),
alone AS (SELECT imdb_id FROM fits GROUP BY imdb_id HAVING count(DISTINCT tmdb_id) = 1),
per_movie AS (
    SELECT tmdb_id, count(DISTINCT imdb_id) = 1 AND bool_and(imdb_id IN (SELECT imdb_id FROM alone)) AS matched,
           max_by(imdb_id, pos) AS imdb_id, arg_max_null(omdb_rating, pos) AS omdb_rating, arg_max_null(omdb_vote_count, pos) AS omdb_vote_count
    FROM fits GROUP BY tmdb_id
)
SELECT m.tmdb_id, CASE WHEN p.matched IS NULL THEN 'none' WHEN p.matched THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN p.matched THEN p.imdb_id END AS imdb_id, CASE WHEN p.matched THEN p.omdb_rating END AS omdb_rating,
       CASE WHEN p.matched THEN p.omdb_vote_count END AS omdb_vote_count
FROM movies m LEFT JOIN per_movie p USING (tmdb_id)
