SELECT dq_valid_rating_range_pct FROM run_metrics
