SELECT * FROM run_gates WHERE ordinal < 11
UNION ALL
SELECT ordinal, rule, round(observed + 24, 6), op, bound, coalesce(observed + 24 <= bound, false)
FROM run_gates
WHERE ordinal = 11
