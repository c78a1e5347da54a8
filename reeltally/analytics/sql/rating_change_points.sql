WITH sides AS (
    SELECT movie_id, rating_date AS change_date,
           (sum(ratings_count) OVER earlier)::BIGINT AS count_before,
           sum(rating_sum) OVER earlier / count_before AS avg_before,
           (sum(ratings_count) OVER later)::BIGINT AS count_after,
           sum(rating_sum) OVER later / count_after AS avg_after
    FROM movie_days
    WINDOW in_order AS (PARTITION BY movie_id ORDER BY rating_date),
           earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT *, floor(
    count_before * count_after / (count_before + count_after) * (avg_before - avg_after) ^ 2 * 1e6
    + 0.5 + 1e-8
) / 1e6 AS strength
FROM sides
WHERE count_before >= 10 AND count_after >= 10
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY strength DESC, change_date) = 1
