SELECT * REPLACE (ordinal - 7 AS ordinal) FROM run_gates WHERE rule LIKE 'dq%'
