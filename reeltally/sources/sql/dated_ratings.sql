-- Valid ratings with a movie and a real day.
SELECT *,
       CAST(date_trunc('week', rating_date) AS DATE) AS week_start,
       CAST(date_trunc('month', rating_date) AS DATE) AS month_start
FROM valid_ratings
WHERE movie_id IS NOT NULL AND rating_date IS NOT NULL
