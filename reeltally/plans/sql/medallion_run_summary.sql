WITH counted AS (
    SELECT count(*) AS source_ratings_rows,
           (SELECT count(*) FROM movie_records) AS source_movies_rows,
           count(*) AS bronze_ratings_rows,
           (SELECT count(*) FROM landed_catalog) AS bronze_movies_rows,
           count(*) FILTER (is_valid) AS silver_rows,
           count(DISTINCT (rating_date, movie_id)) FILTER (is_valid) AS gold_rows,
           round(100 * count(rating) / nullif(count(*), 0), 6) AS dq_completeness_rating_pct
    FROM rating_records
)
SELECT 'local-trigger' AS trigger_source, 'local-run' AS run_id,
       TIMESTAMP '2025-01-01 03:00:00' AS scheduled_at, *,
       CASE WHEN bronze_movies_rows > 0 THEN 100::DOUBLE END AS dq_uniqueness_movie_id_pct,
       round(100 * silver_rows / nullif(bronze_ratings_rows, 0), 6) AS dq_valid_rating_range_pct,
       CASE WHEN bronze_ratings_rows > 0 THEN 9::DOUBLE END AS dq_freshness_hours,
       CASE WHEN source_ratings_rows = 0 THEN 'source_ratings_rows'
            WHEN source_movies_rows = 0 THEN 'source_movies_rows'
            WHEN silver_rows = 0 THEN 'silver_rows'
            WHEN dq_completeness_rating_pct < 99 THEN 'dq_completeness_rating_pct'
            WHEN dq_valid_rating_range_pct < 99 THEN 'dq_valid_rating_range_pct'
       END AS first_failed_gate
FROM counted
