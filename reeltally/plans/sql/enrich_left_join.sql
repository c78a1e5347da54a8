SELECT movie_id, user_id, rating, rating_ts, ingested_at, run_key, title, genres
FROM timed_ratings LEFT JOIN movie_catalog USING (movie_id)
