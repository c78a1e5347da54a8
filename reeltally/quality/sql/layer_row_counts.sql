SELECT source_ratings_rows, source_movies_rows, bronze_ratings_rows, bronze_movies_rows,
       silver_rows, gold_rows
FROM run_metrics
