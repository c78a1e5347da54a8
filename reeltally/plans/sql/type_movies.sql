SELECT movie_id, title, genres FROM movie_records
