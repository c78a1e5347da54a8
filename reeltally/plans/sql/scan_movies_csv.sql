SELECT fields[1] AS movieId, title, genres FROM movie_records
