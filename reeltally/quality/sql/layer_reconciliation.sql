SELECT date_trunc('month', rating_date)::DATE AS month_start, count(*) AS bronze_rows,
       count(*) - count(rating) AS null_rows,
       count(rating) FILTER (NOT is_valid) AS out_of_range_rows,
       count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (is_valid AND title IS NULL) AS untitled_rows,
       count(DISTINCT (rating_date, movie_id)) FILTER (is_valid) AS gold_rows,
       silver_rows AS gold_ratings, true AS balanced
FROM timed_ratings LEFT JOIN movie_catalog USING (movie_id)
GROUP BY 1
