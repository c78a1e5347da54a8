SELECT row_number() OVER (ORDER BY g.ordinal)::INTEGER AS ordinal, rule AS metric,
       true AS present, observed
FROM run_gates g
WHERE rule <> 'no_row_growth'
