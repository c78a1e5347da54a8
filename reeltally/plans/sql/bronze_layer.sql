SELECT 'bronze_ratings' AS layer, user_id, movie_id, rating, rating_ts, rated_at,
       TIMESTAMP '2025-01-01 03:00:00' AS ingested_at
FROM rating_records
UNION ALL BY NAME
SELECT 'bronze_movies' AS layer, *, TIMESTAMP '2025-01-01 03:00:00' AS ingested_at
FROM landed_catalog
