SELECT dq_uniqueness_movie_id_pct, source_uniqueness_movie_id_pct FROM run_metrics
