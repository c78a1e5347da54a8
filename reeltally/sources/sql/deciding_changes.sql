SELECT *
FROM effective_changes
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC) = 1
