SELECT movie_id, count(*) AS ratings_count, min(rating_date) AS first_date,
       max(rating_date) AS last_date,
       round(
           365 * (count(*) * sum(x * rating) - sum(x) * sum(rating))
           / (count(*) * sum(x * x) - sum(x) * sum(x)),
           6
       ) AS slope_per_year
FROM (SELECT *, rating_date - DATE '2024-01-01' AS x FROM dated_ratings)
GROUP BY movie_id
HAVING first_date < last_date
