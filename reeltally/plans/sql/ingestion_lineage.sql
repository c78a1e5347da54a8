SELECT run_key, file_name,
       CASE WHEN dag_id <> '' THEN coalesce(nullif(run_id, ''), 'airflow-run')
            ELSE coalesce(run_id, 'local-run') END AS run_id,
       CASE WHEN dag_id <> '' THEN 'airflow'
            ELSE coalesce(trigger_source, 'local-trigger') END AS trigger_source,
       coalesce(scheduled_at, started_at) AT TIME ZONE 'UTC' AS scheduled_at,
       nullif(dag_id, '') AS dag_id, row_count
FROM (
    SELECT run_key, file_name, count(*) FILTER (trim(csv_line, ' ') <> '') AS row_count
    FROM rating_lines
    GROUP BY run_key, file_name
) LEFT JOIN ingest_runs USING (run_key)
