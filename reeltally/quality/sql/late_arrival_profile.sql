SELECT run_key, count(*) AS row_count,
       count(*) FILTER (delay IS NULL) AS undated_rows,
       count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay BETWEEN 0 AND 86400) AS on_time_rows,
       count(*) FILTER (delay > 86400 AND delay <= 604800) AS late_rows,
       count(*) FILTER (delay > 604800) AS very_late_rows,
       count(DISTINCT rating_date) FILTER (is_valid) AS days_touched,
       min(rating_date) FILTER (is_valid) AS oldest_day
FROM (SELECT *, floor(epoch(ingested_at)) - epoch(rated_at) AS delay FROM timed_ratings)
GROUP BY run_key
