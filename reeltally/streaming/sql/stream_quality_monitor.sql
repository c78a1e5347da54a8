SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count,
       round(100 * count(rating) / count(*), 6) AS dq_completeness_rating_pct,
       round(100 * count(*) FILTER (is_valid) / count(*), 6) AS dq_valid_rating_range_pct,
       count(*) - count(c.movie_id) AS unmatched_rows,
       least(dq_completeness_rating_pct, dq_valid_rating_range_pct) < 99 AS alert
FROM timed_ratings LEFT JOIN movie_catalog c USING (movie_id)
GROUP BY 1
