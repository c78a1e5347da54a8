SELECT DISTINCT movie_id, rating_date,
       count(*) OVER one_week AS count_7d, sum(rating) OVER one_week / count_7d AS avg_7d,
       count(*) OVER four_weeks AS count_28d, sum(rating) OVER four_weeks / count_28d AS avg_28d,
       count(*) OVER so_far AS count_to_date, sum(rating) OVER so_far / count_to_date AS avg_to_date
FROM dated_ratings
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_date),
       one_week AS (so_far RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (so_far RANGE INTERVAL 27 DAYS PRECEDING)
