SELECT DISTINCT movie_id, user_id
FROM valid_ratings
WHERE movie_id IS NOT NULL AND user_id IS NOT NULL
