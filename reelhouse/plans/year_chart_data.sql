-- Rows behind the releases bar chart: numeric years only, with their movie counts.
SELECT TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) AS "Year", COUNT(*) AS "Number of Movies"
FROM movies
WHERE release_date IS NOT NULL AND release_date <> '' AND split_part(release_date, '-', 1) <> ''
GROUP BY split_part(release_date, '-', 1)
HAVING TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) IS NOT NULL
