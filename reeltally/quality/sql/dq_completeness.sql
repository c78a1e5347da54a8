SELECT dq_completeness_rating_pct FROM run_metrics
