-- Genre lists as compact JSON arrays.
SELECT tmdb_id,
       CASE WHEN genre_ids IS NULL THEN NULL
            ELSE '[' || array_to_string(list_transform(genre_ids, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ',') || ']'
       END AS genre_ids_json
FROM movies
