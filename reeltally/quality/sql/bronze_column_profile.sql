WITH frequencies AS (
    SELECT 'user_id' AS column_name, user_id::DOUBLE AS shown, count(*) AS n
    FROM ratings GROUP BY user_id
    UNION ALL SELECT 'movie_id', movie_id, count(*) FROM ratings GROUP BY movie_id
    UNION ALL SELECT 'rating', rating, count(*) FROM ratings GROUP BY rating
    UNION ALL SELECT 'rating_ts', rating_ts, count(*) FROM ratings GROUP BY rating_ts
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(max(n) FILTER (shown IS NULL), 0) AS null_count,
       coalesce(max(n) FILTER (isnan(shown)), 0) AS nan_count,
       count(n) AS distinct_count,
       min(shown) FILTER (NOT isnan(shown)) AS min_value,
       max(shown) FILTER (NOT isnan(shown)) AS max_value,
       first(shown ORDER BY n DESC, shown) FILTER (NOT isnan(shown)) AS top_value,
       coalesce(max(n) FILTER (NOT isnan(shown)), 0) AS top_count
FROM (SELECT unnest(['user_id', 'movie_id', 'rating', 'rating_ts']) AS column_name)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
