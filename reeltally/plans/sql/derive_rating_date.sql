SELECT user_id, movie_id, rating, rating_ts, ingested_at, run_key, rating_date FROM timed_ratings
