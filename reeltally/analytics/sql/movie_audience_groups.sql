WITH RECURSIVE links AS (
    SELECT * FROM audience_overlaps WHERE shared_raters >= 5 AND similarity >= 0.3
), reachable (origin, movie_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM audiences
    UNION
    SELECT origin, other_movie_id FROM reachable JOIN links USING (movie_id)
)
SELECT origin AS movie_id, min(movie_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY origin
