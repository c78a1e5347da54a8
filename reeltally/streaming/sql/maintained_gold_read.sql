WITH stages(stage, taken_before) AS (
    VALUES ('rebuilt', TIMESTAMP '2024-01-01'), ('merged', TIMESTAMP '2024-07-01'),
           ('streamed', TIMESTAMP 'infinity')
)
SELECT stage, rating_date, movie_id, title, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid_ratings
JOIN stages ON ingested_at < taken_before
LEFT JOIN movie_catalog USING (movie_id)
GROUP BY stage, rating_date, movie_id, title
