-- Movies per year text (date text before the first hyphen); unusable dates dropped.
SELECT split_part(release_date, '-', 1) AS year, COUNT(*) AS releases
FROM movies
WHERE release_date IS NOT NULL AND release_date <> '' AND split_part(release_date, '-', 1) <> ''
GROUP BY 1
