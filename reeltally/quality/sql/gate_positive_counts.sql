SELECT * FROM run_gates WHERE ordinal <= 6
