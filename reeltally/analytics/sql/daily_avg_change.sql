SELECT movie_id, rating_date, avg_rating, lag(rating_date) OVER in_order AS previous_date,
       (rating_date - previous_date)::INTEGER AS gap_days,
       round(avg_rating - lag(avg_rating) OVER in_order, 4) AS avg_change
FROM movie_days
WINDOW in_order AS (PARTITION BY movie_id ORDER BY rating_date)
