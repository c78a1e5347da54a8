SELECT movie_id, title, count(*) AS rated_days, sum(ratings_count)::BIGINT AS ratings_count,
       round(stddev_samp(avg_rating), 6) AS daily_stddev,
       min(min_rating) AS min_rating, max(max_rating) AS max_rating,
       daily_stddev <= 0.5 AS is_stable
FROM movie_days LEFT JOIN movie_catalog USING (movie_id)
GROUP BY movie_id, title
HAVING count(*) >= 2
