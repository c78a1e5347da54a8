SELECT movie_id, user_id, rating, rating_ts, rated_at, ingested_at, title, genres, rating_date
FROM valid_ratings LEFT JOIN movie_catalog USING (movie_id)
