SELECT user_id, movie_id, rating, rating_ts, rated_at,
       TIMESTAMP '2025-01-01 03:00:00' AS ingested_at
FROM rating_records
