-- Every two movies with a user in common, in both directions.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS raters FROM audiences)
SELECT a.movie_id, b.movie_id AS other_movie_id, a.raters, b.raters AS other_raters,
       count(*) AS shared_raters, count(*) / (a.raters + b.raters - count(*)) AS similarity
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.raters, b.raters
