SELECT make_timestamp((floor(rating_ts / 21600)::BIGINT - back) * 21600 * 1000000) AS window_start,
       movie_id, count(*) AS ratings_count,
       floor(sum(rating) * 10000 / count(*) + 0.5) / 10000 AS avg_rating
FROM (SELECT *, unnest(range(4)) AS back FROM dated_ratings)
GROUP BY 1, 2
HAVING count(*) >= 5
