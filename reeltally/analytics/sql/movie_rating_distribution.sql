SELECT movie_id, count(*) AS ratings_count,
       list(rating ORDER BY rating)[ceil(count(*) * 0.25)::BIGINT] AS lower_quartile,
       list(rating ORDER BY rating)[ceil(count(*) * 0.5)::BIGINT] AS median_rating,
       list(rating ORDER BY rating)[ceil(count(*) * 0.75)::BIGINT] AS upper_quartile,
       first(rating ORDER BY frequency DESC, rating) AS mode_rating,
       count(*) FILTER (rating <= 2) / count(*) AS low_share,
       count(*) FILTER (rating >= 4) / count(*) AS high_share
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS frequency FROM valid_ratings)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
