WITH marked AS (
    SELECT *, rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) > 1800
              AS opens
    FROM valid_ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rating_ts) AS sitting
    FROM marked
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS ratings_count, avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, sitting
