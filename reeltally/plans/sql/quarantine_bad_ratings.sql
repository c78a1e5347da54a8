SELECT line_id, file_name, csv_line,
       CASE WHEN fields[3] IS NULL THEN 'missing_rating'
            WHEN rating IS NULL THEN 'malformed_rating'
            ELSE 'out_of_range' END AS reason
FROM rating_records
WHERE NOT is_valid
