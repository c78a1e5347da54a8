SELECT rating_date, movie_id, title, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid_ratings LEFT JOIN movie_catalog USING (movie_id)
WHERE ingested_at < TIMESTAMP '2024-07-01' OR rating_date BETWEEN '2024-05-01' AND '2024-08-31'
GROUP BY rating_date, movie_id, title
