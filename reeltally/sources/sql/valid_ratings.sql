SELECT * FROM timed_ratings WHERE is_valid
