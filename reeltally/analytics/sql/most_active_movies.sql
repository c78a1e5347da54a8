SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, movie_id)::INTEGER
           AS rank,
       movie_id, title, count(*) AS ratings_count
FROM dated_ratings LEFT JOIN movie_catalog USING (movie_id)
GROUP BY month_start, movie_id, title
QUALIFY rank <= 10
