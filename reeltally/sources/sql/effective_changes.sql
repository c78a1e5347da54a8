-- One change per movie and instant; a delete has neither title nor genres.
SELECT change_id, movie_id, is_delete, changed_at AT TIME ZONE 'UTC' AS changed_at,
       CASE WHEN NOT is_delete THEN title END AS title,
       CASE WHEN NOT is_delete THEN genres END AS genres
FROM movie_changes c
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, c.changed_at ORDER BY change_id DESC) = 1
