SELECT r.movie_id, user_id, rating, rating_ts,
       CASE WHEN change_id IS NULL THEN c.title ELSE e.title END AS title,
       CASE WHEN change_id IS NULL THEN c.genres ELSE e.genres END AS genres,
       change_id
FROM valid_ratings r
ASOF LEFT JOIN effective_changes e ON e.movie_id = r.movie_id AND e.changed_at <= r.rated_at
LEFT JOIN movie_catalog c ON c.movie_id = r.movie_id
