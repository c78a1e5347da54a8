WITH gated AS (
    SELECT *, CASE WHEN round(100 * avg(is_valid::INTEGER) OVER (PARTITION BY run_key), 6) >= 99
                   THEN rating END AS kept
    FROM timed_ratings
)
SELECT rating_date, movie_id,
       CASE WHEN count(kept) = 0 THEN 'deleted' ELSE 'updated' END AS rollback_action,
       count(*) AS old_count, count(kept) AS ratings_count,
       floor(sum(kept) * 10000 / count(kept) + 0.5) / 10000 AS avg_rating,
       min(kept) AS min_rating, max(kept) AS max_rating
FROM gated
WHERE is_valid
GROUP BY rating_date, movie_id
HAVING count(kept) < count(*)
