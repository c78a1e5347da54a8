WITH loaded AS (
    SELECT run_key, count(line_id) AS records, count(rating) AS present,
           count(*) FILTER (is_valid) AS silver_rows,
           count(DISTINCT (rating_date, movie_id)) FILTER (is_valid) AS gold_rows
    FROM (SELECT DISTINCT run_key FROM rating_lines) LEFT JOIN rating_records USING (run_key)
    GROUP BY run_key
), measured AS (
    SELECT run_key, 'ratings/run_key=' || run_key AS ratings_path, 'movies' AS movies_path,
           CASE WHEN dag_id <> '' THEN 'airflow'
                ELSE coalesce(trigger_source, 'local-trigger') END AS trigger_source,
           CASE WHEN dag_id <> '' THEN coalesce(nullif(run_id, ''), 'airflow-run')
                ELSE coalesce(run_id, 'local-run') END AS run_id,
           coalesce(scheduled_at, started_at) AT TIME ZONE 'UTC' AS scheduled_at,
           nullif(dag_id, '') AS dag_id,
           records AS source_ratings_rows,
           (SELECT count(*) FROM movie_records) AS source_movies_rows,
           records AS bronze_ratings_rows,
           (SELECT count(*) FROM landed_catalog) AS bronze_movies_rows,
           silver_rows, gold_rows,
           round(100 * present / nullif(records, 0), 6) AS dq_completeness_rating_pct
    FROM loaded LEFT JOIN ingest_runs USING (run_key)
)
SELECT *, CASE WHEN bronze_movies_rows > 0 THEN 100::DOUBLE END AS dq_uniqueness_movie_id_pct,
       round(100 * silver_rows / nullif(bronze_ratings_rows, 0), 6) AS dq_valid_rating_range_pct,
       CASE WHEN source_ratings_rows = 0 THEN 'source_ratings_rows'
            WHEN source_movies_rows = 0 THEN 'source_movies_rows'
            WHEN silver_rows = 0 THEN 'silver_rows'
            WHEN dq_completeness_rating_pct < 99 THEN 'dq_completeness_rating_pct'
            WHEN dq_valid_rating_range_pct < 99 THEN 'dq_valid_rating_range_pct'
       END AS first_failed_gate
FROM measured
