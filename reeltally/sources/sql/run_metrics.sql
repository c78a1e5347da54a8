WITH r AS (
    SELECT count(*) AS total, count(rating) AS present, count(*) FILTER (is_valid) AS in_range,
           count(DISTINCT (rating_date, movie_id)) FILTER (is_valid) AS gold_rows,
           floor(epoch(max(ingested_at))) AS latest
    FROM timed_ratings
), m AS (
    SELECT (SELECT count(*) FROM movies) AS total, (SELECT count(*) FROM movie_catalog) AS ids
)
SELECT r.total AS source_ratings_rows, m.total AS source_movies_rows,
       r.total AS bronze_ratings_rows, m.ids AS bronze_movies_rows,
       in_range AS silver_rows, gold_rows,
       round(100 * present / nullif(r.total, 0), 6) AS dq_completeness_rating_pct,
       100 * m.ids / nullif(m.ids, 0) AS dq_uniqueness_movie_id_pct,
       round(100 * in_range / nullif(r.total, 0), 6) AS dq_valid_rating_range_pct,
       round((epoch(TIMESTAMP '2025-01-01 12:00:00') - latest) / 3600, 6) AS dq_freshness_hours,
       round(100 * m.ids / nullif(m.total, 0), 6) AS source_uniqueness_movie_id_pct
FROM r, m
