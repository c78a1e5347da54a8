SELECT movie_id, title, genres
FROM movie_records
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1
