WITH sized AS (
    SELECT run_key, started_at, count(ingested_at) AS row_count
    FROM ingest_runs LEFT JOIN ratings USING (run_key)
    GROUP BY run_key, started_at
)
SELECT run_key, row_count,
       CASE WHEN count(*) OVER earlier = 14 THEN median(row_count) OVER earlier END AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'unknown'
            WHEN row_count < usual_rows / 2 THEN 'low'
            WHEN row_count > usual_rows * 2 THEN 'high'
            ELSE 'normal' END AS verdict
FROM sized
WINDOW earlier AS (ORDER BY started_at, run_key ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
