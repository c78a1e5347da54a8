WITH repeated AS (
    SELECT movie_id, count(*) AS source_rows, count(DISTINCT (title, genres)) AS versions
    FROM movies
    GROUP BY movie_id
    HAVING count(*) > 1
)
SELECT movie_id, source_rows, versions, title AS kept_title, genres AS kept_genres,
       count(rating) AS valid_ratings, count(rating) * (source_rows - 1) AS surplus_rows
FROM repeated JOIN movie_catalog USING (movie_id) LEFT JOIN valid_ratings USING (movie_id)
GROUP BY 1, 2, 3, 4, 5
