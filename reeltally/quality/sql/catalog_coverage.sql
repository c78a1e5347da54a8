SELECT movie_id,
       CASE WHEN count(rating) = 0 THEN 'unrated'
            WHEN count(c.movie_id) = 0 THEN 'orphan'
            WHEN count(title) = 0 THEN 'untitled' END AS problem,
       count(rating) AS ratings_count, count(DISTINCT user_id) AS raters
FROM valid_ratings FULL JOIN movie_catalog c USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
HAVING problem IS NOT NULL
