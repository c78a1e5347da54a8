WITH counted AS (
    SELECT movie_id, title, count(rating) AS ratings_count
    FROM movie_catalog LEFT JOIN valid_ratings USING (movie_id)
    WHERE movie_id IS NOT NULL AND trim(title, ' ') <> ''
    GROUP BY movie_id, title
)
SELECT movie_id, title, min(movie_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       ratings_count, (sum(ratings_count) OVER alike)::BIGINT AS group_ratings
FROM counted
WINDOW alike AS (PARTITION BY regexp_replace(lower(trim(title, ' ')), ' +', ' ', 'g'))
QUALIFY group_size > 1
