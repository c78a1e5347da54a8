SELECT movie_id,
       CASE WHEN o.movie_id IS NULL THEN 'added'
            WHEN n.movie_id IS NULL THEN 'removed'
            WHEN nullif(o.title, '') IS DISTINCT FROM nullif(n.title, '')
              OR nullif(o.genres, '') IS DISTINCT FROM nullif(n.genres, '') THEN 'changed'
       END AS difference,
       o.title AS old_title, o.genres AS old_genres, n.title AS new_title, n.genres AS new_genres
FROM movie_catalog o FULL JOIN landed_catalog n USING (movie_id)
WHERE movie_id IS NOT NULL AND difference IS NOT NULL
