SELECT rating_date, movie_id, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM dated_ratings
WHERE ingested_at < rating_date + INTERVAL 72 HOURS
  AND rating_date + INTERVAL 72 HOURS <= (SELECT max(ingested_at) FROM timed_ratings)
GROUP BY rating_date, movie_id
