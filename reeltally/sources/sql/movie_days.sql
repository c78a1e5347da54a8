SELECT movie_id, rating_date, count(*) AS ratings_count, sum(rating) AS rating_sum,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM dated_ratings
GROUP BY movie_id, rating_date
