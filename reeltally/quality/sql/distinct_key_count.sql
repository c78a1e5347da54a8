SELECT count(*) AS distinct_keys FROM (SELECT DISTINCT movie_id FROM movies)
