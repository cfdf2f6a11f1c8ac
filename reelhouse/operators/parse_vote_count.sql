-- Each distinct raw vote-count text with the integer it denotes, over readable error-free rating bodies.
WITH r AS (SELECT DISTINCT ON (pos, attempt) pos, attempt, body FROM rating_responses WHERE error IS NULL),
v AS (
    SELECT json_extract_string(body, '$.imdbVotes') AS raw_votes FROM r
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
)
SELECT raw_votes, CASE WHEN regexp_full_match(replace(raw_votes, ',', ''), '-?[0-9]+') THEN TRY_CAST(replace(raw_votes, ',', '') AS BIGINT) END AS omdb_vote_count, COUNT(*) AS rows FROM v GROUP BY raw_votes
