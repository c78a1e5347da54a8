WITH loads AS (
    SELECT DISTINCT ingested_at FROM timed_ratings
), checks AS (
    SELECT unnest(generate_series(min(ingested_at)::DATE, max(ingested_at)::DATE, INTERVAL 1 DAY))
           + INTERVAL 12 HOUR AS checked_at
    FROM loads
)
SELECT checked_at::DATE AS check_date, max(ingested_at) AS last_ingested_at,
       round((epoch(checked_at) - floor(epoch(last_ingested_at))) / 3600, 6) AS dq_freshness_hours,
       coalesce(dq_freshness_hours <= 24, false) AS passed
FROM checks LEFT JOIN loads ON ingested_at <= checked_at
GROUP BY checked_at
