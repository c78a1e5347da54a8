WITH marked AS (
    SELECT *, rating_date - (row_number() OVER in_order)::INTEGER AS streak,
           rating_date - lag(rating_date) OVER in_order - 1 AS silence,
           2 * sum(ratings_count) OVER in_order >= sum(ratings_count) OVER (PARTITION BY movie_id)
               AS past_half
    FROM movie_days
    WINDOW in_order AS (PARTITION BY movie_id ORDER BY rating_date)
)
SELECT movie_id, min(rating_date) AS first_date, max(rating_date) AS last_date,
       first(rating_date ORDER BY ratings_count DESC, rating_date) AS peak_date,
       max(ratings_count) AS peak_count, min(rating_date) FILTER (past_half) AS half_date,
       max(streak_days)::INTEGER AS longest_streak,
       coalesce(max(silence), 0)::INTEGER AS longest_silence
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, streak) AS streak_days FROM marked)
GROUP BY movie_id
