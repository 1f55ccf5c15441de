-- Observed and expected counts from the table levels(column_name, level, row_count, high_count).
WITH cells AS (
    SELECT *, true AS high_adoption, high_count AS observed FROM levels
    UNION ALL SELECT *, false, row_count - high_count FROM levels
)
SELECT column_name, level, high_adoption, observed,
    row_count * sum(observed) OVER (PARTITION BY column_name, high_adoption)
        / sum(observed) OVER (PARTITION BY column_name) AS expected
FROM cells
QUALIFY expected > 0
