WITH first_arrivals AS (
    SELECT change_id, min(arrived_at) AS arrived_at FROM change_arrivals GROUP BY change_id
), known AS (
    SELECT movie_id, ingested_at, change_id,
           CASE WHEN NOT is_delete THEN title END AS title,
           CASE WHEN NOT is_delete THEN genres END AS genres
    FROM (SELECT DISTINCT movie_id, ingested_at FROM valid_ratings)
    JOIN movie_changes USING (movie_id)
    LEFT JOIN first_arrivals USING (change_id)
    WHERE greatest(changed_at, arrived_at) AT TIME ZONE 'UTC' <= ingested_at
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, ingested_at ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT user_id, movie_id, rating, rating_ts, ingested_at,
       CASE WHEN change_id IS NULL THEN c.title ELSE k.title END AS title,
       CASE WHEN change_id IS NULL THEN c.genres ELSE k.genres END AS genres,
       change_id
FROM valid_ratings
LEFT JOIN known k USING (movie_id, ingested_at)
LEFT JOIN movie_catalog c USING (movie_id)
