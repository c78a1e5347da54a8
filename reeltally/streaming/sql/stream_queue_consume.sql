SELECT * FROM queued_ratings
