SELECT fields[1] AS userId, fields[2] AS movieId, fields[3] AS rating, fields[4] AS "timestamp"
FROM rating_records
