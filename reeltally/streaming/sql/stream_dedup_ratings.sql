SELECT DISTINCT user_id, movie_id, rating, rating_ts FROM valid_ratings
