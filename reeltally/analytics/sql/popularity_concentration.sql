WITH ranked AS (
    SELECT month_start, count(*) AS n, row_number() OVER descending AS place,
           sum(count(*)) OVER descending - count(*) AS above,
           count(*) OVER (PARTITION BY month_start) AS rated_movies,
           (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS ratings_count
    FROM dated_ratings
    GROUP BY month_start, movie_id
    WINDOW descending AS (PARTITION BY month_start ORDER BY count(*) DESC, movie_id)
)
SELECT month_start, rated_movies, ratings_count, max(n) / ratings_count AS top_share,
       count(*) FILTER (5 * above < 4 * ratings_count) AS head_movies,
       round(sum((rated_movies + 1 - 2 * place) * n) / (rated_movies * ratings_count), 6) AS gini
FROM ranked
GROUP BY month_start, rated_movies, ratings_count
