SELECT user_id, movie_id, rating, rating_ts, ingested_at
FROM valid_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rating_ts DESC NULLS LAST, ingested_at DESC, rating DESC
) = 1
