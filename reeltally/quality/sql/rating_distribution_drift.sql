WITH counted AS (
    SELECT run_key, CASE WHEN is_valid THEN ceil(rating * 2) ELSE 0 END AS bucket, count(*) AS n
    FROM timed_ratings
    GROUP BY ALL
), filled AS (
    SELECT run_key, coalesce(n, 0) AS own,
           sum(coalesce(n, 0)) OVER (PARTITION BY bucket ORDER BY run_key) - own AS earlier
    FROM (SELECT DISTINCT run_key, unnest(range(11)) AS bucket FROM counted)
    LEFT JOIN counted USING (run_key, bucket)
), totalled AS (
    SELECT *, sum(own) OVER run AS row_count, sum(earlier) OVER run AS baseline_rows
    FROM filled
    WINDOW run AS (PARTITION BY run_key)
)
SELECT run_key, row_count::BIGINT AS row_count, baseline_rows::BIGINT AS baseline_rows,
       sum(abs(own / row_count - earlier / nullif(baseline_rows, 0))) / 2 AS distance
FROM totalled
GROUP BY 1, 2, 3
