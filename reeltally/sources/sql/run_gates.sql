WITH rules AS (
    SELECT unnest([
        {ordinal: 1, rule: 'source_ratings_rows', observed: source_ratings_rows::DOUBLE,
         op: '>', bound: 0::DOUBLE},
        (2, 'source_movies_rows', source_movies_rows, '>', 0),
        (3, 'bronze_ratings_rows', bronze_ratings_rows, '>', 0),
        (4, 'bronze_movies_rows', bronze_movies_rows, '>', 0),
        (5, 'silver_rows', silver_rows, '>', 0),
        (6, 'gold_rows', gold_rows, '>', 0),
        (7, 'no_row_growth', silver_rows, '<=', bronze_ratings_rows),
        (8, 'dq_completeness_rating_pct', dq_completeness_rating_pct, '>=', 99),
        (9, 'dq_uniqueness_movie_id_pct', dq_uniqueness_movie_id_pct, '>=', 100),
        (10, 'dq_valid_rating_range_pct', dq_valid_rating_range_pct, '>=', 99),
        (11, 'dq_freshness_hours', dq_freshness_hours, '<=', 24)
    ], recursive := true)
    FROM run_metrics
)
SELECT *, coalesce(
    CASE op WHEN '>' THEN observed > bound WHEN '>=' THEN observed >= bound
            ELSE observed <= bound END,
    false
) AS passed
FROM rules
