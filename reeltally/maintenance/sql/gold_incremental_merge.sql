SELECT rating_date, movie_id, title, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CASE WHEN min(ingested_at) >= TIMESTAMP '2024-07-01' THEN 'inserted'
            WHEN max(ingested_at) < TIMESTAMP '2024-07-01' THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM valid_ratings LEFT JOIN movie_catalog USING (movie_id)
GROUP BY rating_date, movie_id, title
