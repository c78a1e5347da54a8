SELECT run_key, count(is_valid) AS bronze_ratings_rows, count(*) FILTER (is_valid) AS silver_rows,
       round(100 * count(rating) / nullif(bronze_ratings_rows, 0), 6) AS dq_completeness_rating_pct,
       round(100 * silver_rows / nullif(bronze_ratings_rows, 0), 6) AS dq_valid_rating_range_pct,
       CASE WHEN bronze_ratings_rows = 0 THEN 'bronze_ratings_rows'
            WHEN silver_rows = 0 THEN 'silver_rows'
            WHEN dq_completeness_rating_pct < 99 THEN 'dq_completeness_rating_pct'
            WHEN dq_valid_rating_range_pct < 99 THEN 'dq_valid_rating_range_pct'
       END AS first_failed_gate
FROM timed_ratings FULL JOIN ingest_runs USING (run_key)
GROUP BY run_key
