SELECT user_id, movie_id, rating, rating_ts, ingested_at, run_key
FROM timed_ratings
WHERE rating IS NOT NULL
