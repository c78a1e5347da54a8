WITH editions AS (
    SELECT *, lead(from_edition) OVER (PARTITION BY rating_date, movie_id ORDER BY from_edition)
              AS to_edition
    FROM (
        SELECT DISTINCT rating_date, movie_id,
               date_trunc('month', ingested_at)::DATE AS from_edition
        FROM valid_ratings
    )
)
SELECT e.*, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM editions e
JOIN valid_ratings r
  ON r.rating_date IS NOT DISTINCT FROM e.rating_date
 AND r.movie_id IS NOT DISTINCT FROM e.movie_id
 AND r.ingested_at < e.from_edition + INTERVAL 1 MONTH
GROUP BY ALL
