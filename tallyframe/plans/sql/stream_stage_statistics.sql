WITH valid AS (SELECT * FROM ({{raw_responses}}) WHERE NOT {{is_invalid}} AND ai_adoption_stage IS NOT NULL),
cells AS (
    SELECT ai_adoption_stage, measure, value::DOUBLE AS value
    FROM valid UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_maturity_score, ai_training_hours, productivity_change_percent, employee_satisfaction_score,
        cost_reduction_percent
    ))
)
SELECT ai_adoption_stage, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
