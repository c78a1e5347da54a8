WITH declared (layer, column_name, declared_type, place) AS (
    VALUES ('bronze_ratings', 'user_id', 'long', 1), ('bronze_ratings', 'movie_id', 'long', 2),
           ('bronze_ratings', 'rating', 'double', 3), ('bronze_ratings', 'rating_ts', 'long', 4),
           ('bronze_ratings', 'rated_at', 'timestamp', NULL),
           ('bronze_ratings', 'ingested_at', 'timestamp', NULL),
           ('bronze_movies', 'movie_id', 'long', 1), ('bronze_movies', 'title', 'string', 2),
           ('bronze_movies', 'genres', 'string', 3),
           ('bronze_movies', 'ingested_at', 'timestamp', NULL)
), records AS (
    SELECT 'bronze_ratings' AS layer, fields,
           [user_id IS NULL, movie_id IS NULL, rating IS NULL, rating_ts IS NULL] AS untyped
    FROM rating_records
    UNION ALL
    SELECT 'bronze_movies', fields, [movie_id IS NULL, false, false] FROM movie_records
)
SELECT layer, column_name, declared_type, place IS NOT NULL AS present, count(fields) AS row_count,
       CASE WHEN present THEN count(fields) - count(fields[place]) END AS null_count,
       CASE WHEN present THEN count(fields[place]) FILTER (untyped[place]) END AS uncastable_count
FROM declared LEFT JOIN records USING (layer)
GROUP BY layer, column_name, declared_type, place
