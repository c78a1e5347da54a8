SELECT month_start, genre, count(*) AS ratings_count, count(DISTINCT user_id) AS raters,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       count(*) / month_ratings AS month_share
FROM (SELECT *, count(*) OVER (PARTITION BY month_start) AS month_ratings FROM dated_ratings)
LEFT JOIN movie_genres USING (movie_id)
GROUP BY month_start, genre, month_ratings
