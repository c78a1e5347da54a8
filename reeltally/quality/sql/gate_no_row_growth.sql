SELECT * REPLACE (1 AS ordinal) FROM run_gates WHERE rule = 'no_row_growth'
