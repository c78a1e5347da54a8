SELECT 'bronze_ratings' AS layer, count(*) AS row_count, count(DISTINCT [movie_id]) AS movie_ids,
       count(*) AS ratings_held
FROM ratings
UNION ALL
SELECT 'bronze_movies', count(*), count(*), 0 FROM movie_catalog
UNION ALL
SELECT 'silver_ratings_enriched', count(*), count(DISTINCT [movie_id]), count(*) FROM valid_ratings
UNION ALL
SELECT 'gold_movie_daily_metrics', count(*), count(DISTINCT [movie_id]),
       coalesce(sum(ratings_count), 0)::BIGINT
FROM gold
