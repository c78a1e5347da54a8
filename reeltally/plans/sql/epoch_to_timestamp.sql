SELECT user_id, movie_id, rating, rating_ts, ingested_at, run_key, rated_at FROM timed_ratings
