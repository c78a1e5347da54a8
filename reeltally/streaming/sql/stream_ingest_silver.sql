SELECT movie_id, user_id, rating, rating_ts, rated_at, title, genres, rating_date
FROM rating_records LEFT JOIN landed_catalog USING (movie_id)
WHERE is_valid
