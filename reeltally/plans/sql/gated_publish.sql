WITH passing AS (
    SELECT file_name
    FROM rating_records
    GROUP BY file_name
    HAVING round(100 * count(*) FILTER (is_valid) / count(*), 6) >= 99
)
SELECT rating_date, movie_id, title, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM rating_records JOIN passing USING (file_name) LEFT JOIN landed_catalog USING (movie_id)
WHERE is_valid
GROUP BY rating_date, movie_id, title
