SELECT user_id, count(*) AS ratings_count, count(DISTINCT movie_id) AS movies_rated,
       count(DISTINCT rating_date) AS active_days, min(rating_date) AS first_date,
       max(rating_date) AS last_date, max(day_count) AS busiest_day_count,
       avg(rating) AS avg_rating, avg(movie_mean) AS crowd_avg
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, rating_date) AS day_count,
           avg(rating) OVER (PARTITION BY movie_id) AS movie_mean
    FROM dated_ratings
    WHERE user_id IS NOT NULL
)
GROUP BY user_id
