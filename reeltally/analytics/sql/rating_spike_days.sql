SELECT d.movie_id, d.rating_date, ratings_count, rating_sum / ratings_count AS avg_rating,
       count(rating) AS prior_count, avg(rating) AS prior_avg
FROM (SELECT * FROM movie_days WHERE ratings_count >= 10) d
LEFT JOIN dated_ratings r
  ON r.movie_id = d.movie_id AND d.rating_date - r.rating_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4
HAVING 28 * ratings_count >= 5 * prior_count
