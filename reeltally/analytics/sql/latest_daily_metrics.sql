SELECT * FROM gold ORDER BY rating_date DESC NULLS LAST, movie_id NULLS LAST LIMIT 20
