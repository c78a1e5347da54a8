WITH days AS (
    SELECT *, avg_rating::DECIMAL(9, 4) - lag(avg_rating::DECIMAL(9, 4)) OVER (
        PARTITION BY movie_id ORDER BY rating_date
    ) AS change
    FROM gold
    WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL
), months AS (
    SELECT date_trunc('month', rating_date)::DATE AS month_start, movie_id, title,
           count(*) AS rated_days, sum(ratings_count)::BIGINT AS ratings_count,
           sum(change)::DOUBLE AS net_change, max(abs(change))::DOUBLE AS largest_change,
           round(stddev_samp(avg_rating), 6) AS daily_stddev
    FROM days
    GROUP BY ALL
)
SELECT month_start, movie_id, title, rated_days, ratings_count,
       row_number() OVER (
           PARTITION BY month_start ORDER BY ratings_count DESC, movie_id
       )::INTEGER AS activity_rank,
       net_change, largest_change, daily_stddev, daily_stddev <= 0.5 AS is_stable
FROM months
