SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INTEGER
           AS rank,
       other_movie_id AS similar_movie_id, shared_raters, similarity
FROM audience_overlaps
WHERE shared_raters >= 5
QUALIFY rank <= 10
