SELECT measure_a, measure_b, r
FROM (SELECT *, {{measure_order}} AS names FROM ({{correlation_matrix}}))
WHERE list_position(names, measure_a) < list_position(names, measure_b) AND r IS NOT NULL
ORDER BY abs(r) DESC, list_position(names, measure_a), list_position(names, measure_b)
LIMIT 1
