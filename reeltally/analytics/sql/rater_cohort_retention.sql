WITH active AS (
    SELECT user_id, rating_date,
           date_trunc('month', min(rating_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM valid_ratings
    WHERE user_id IS NOT NULL AND rating_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, rating_date)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_raters, cohort_size,
       active_raters / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 4
