WITH shifted AS (
    SELECT movie_id, rating,
           CASE WHEN rating_ts BETWEEN -62135683200 AND 253402387199
                THEN CAST(to_timestamp(rating_ts) AT TIME ZONE 'Europe/Warsaw' AS DATE)
           END AS local_date
    FROM valid_ratings
)
SELECT CASE WHEN year(local_date) BETWEEN 1 AND 9999 THEN local_date END AS rating_date,
       movie_id, title, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM shifted LEFT JOIN movie_catalog USING (movie_id)
GROUP BY 1, 2, 3
