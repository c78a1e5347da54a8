SELECT nullif(regexp_extract(title, '\(([0-9]{4})\) *$', 1), '')::INTEGER AS release_year,
       count(DISTINCT movie_id) AS movie_count, count(DISTINCT r.movie_id) AS rated_movies,
       count(rating) AS ratings_count,
       floor(sum(rating) * 10000 / count(rating) + 0.5) / 10000 AS avg_rating
FROM movie_catalog LEFT JOIN valid_ratings r USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY 1
