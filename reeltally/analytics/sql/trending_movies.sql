WITH weeks AS (
    SELECT week_start, movie_id, count(*) AS ratings_count FROM dated_ratings GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.ratings_count, 0) AS previous_count,
           w.ratings_count - previous_count AS gain
    FROM weeks w LEFT JOIN weeks p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id)::INTEGER AS rank,
       movie_id, title, ratings_count, previous_count, gain
FROM gains LEFT JOIN movie_catalog USING (movie_id)
WHERE gain > 0
QUALIFY rank <= 10
