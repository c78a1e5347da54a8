SELECT dq_freshness_hours FROM run_metrics
