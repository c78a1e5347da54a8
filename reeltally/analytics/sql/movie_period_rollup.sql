SELECT movie_id, grain,
       CASE grain WHEN 'week' THEN week_start WHEN 'month' THEN month_start
                  WHEN 'year' THEN date_trunc('year', rating_date)::DATE END AS period_start,
       count(DISTINCT rating_date) AS rated_days, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM (SELECT *, unnest(['week', 'month', 'year', 'all']) AS grain FROM dated_ratings)
GROUP BY 1, 2, 3
