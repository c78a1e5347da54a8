WITH rated AS (
    SELECT * FROM valid_ratings WHERE movie_id IS NOT NULL
), scored AS (
    SELECT movie_id, count(*) AS ratings_count,
           round((sum(rating) + 25 * (SELECT avg(rating) FROM rated)) / (count(*) + 25), 6) AS score
    FROM rated
    GROUP BY movie_id
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id)::INTEGER AS rank,
       movie_id, title, ratings_count, score
FROM scored JOIN movie_genres USING (movie_id)
QUALIFY rank <= 10
