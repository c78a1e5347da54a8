SELECT movie_id, count(*) AS ratings_count, count(DISTINCT user_id) AS raters,
       count(*) - count(DISTINCT (user_id, rating_ts, rating)) AS resent_rows,
       count(DISTINCT (user_id, rating_ts, rating)) - count(DISTINCT (user_id, rating_ts))
           AS conflicting_rows,
       count(DISTINCT (user_id, rating_ts)) - raters AS rerating_rows
FROM valid_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY movie_id
HAVING ratings_count > raters
