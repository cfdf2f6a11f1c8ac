-- The catalog after the call holds exactly the rows of movies.
SELECT * FROM movies
