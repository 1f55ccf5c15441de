-- Correlates every ordered pair of measures in each part of the table cells(row_id, part, measure, value).
SELECT a.part, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM cells AS a JOIN cells AS b USING (row_id)
GROUP BY ALL
