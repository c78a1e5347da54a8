SELECT rating_date, title, avg_rating, ratings_count
FROM gold
ORDER BY rating_date DESC NULLS LAST, ratings_count DESC, movie_id NULLS LAST
LIMIT 20
