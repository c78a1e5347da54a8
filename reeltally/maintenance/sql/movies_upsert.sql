SELECT movie_id, title, genres, change_id AS last_change_id
FROM deciding_changes
WHERE NOT is_delete
UNION ALL
SELECT movie_id, title, genres, NULL
FROM movie_catalog ANTI JOIN deciding_changes USING (movie_id)
WHERE movie_id IS NOT NULL
