WITH checked AS (
    SELECT file_name, line_id,
           CASE WHEN fields[1] IS NOT NULL AND user_id IS NULL THEN 'userId'
                WHEN fields[2] IS NOT NULL AND movie_id IS NULL THEN 'movieId'
                WHEN fields[3] IS NOT NULL AND rating IS NULL THEN 'rating'
                WHEN fields[4] IS NOT NULL AND rating_ts IS NULL THEN 'timestamp'
           END AS bad_column
    FROM rating_records
)
SELECT file_name, count(line_id) AS records, count(bad_column) AS malformed_records,
       min(line_id) FILTER (bad_column IS NOT NULL) AS first_bad_line_id,
       arg_min(bad_column, line_id) FILTER (bad_column IS NOT NULL) AS first_bad_column,
       CASE WHEN count(bad_column) = 0 THEN count(line_id) ELSE 0 END AS loaded_rows
FROM (SELECT DISTINCT file_name FROM rating_lines) LEFT JOIN checked USING (file_name)
GROUP BY file_name
