SELECT CASE WHEN rating_ts BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(rating_ts * 1000000)::DATE END AS rating_date,
       movie_id, title, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM queued_ratings LEFT JOIN movie_catalog USING (movie_id)
WHERE rating BETWEEN 0.5 AND 5.0
GROUP BY rating_date, movie_id, title
