SELECT user_id, movie_id, rating, rating_ts FROM rating_records
