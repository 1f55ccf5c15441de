WITH clean AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{clean_responses}})),
cells AS (
    SELECT row_id, industry AS part, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_adoption_rate, ai_maturity_score, ai_training_hours, ai_budget_percentage,
        productivity_change_percent, employee_satisfaction_score, revenue_growth_percent
    ))
),
leaders AS (
    SELECT *, list_position({{measure_order}}, measure_a) AS i, list_position({{measure_order}}, measure_b) AS j
    FROM ({{pair_correlations}})
    WHERE part IS NOT NULL AND i < j AND n >= 3 AND r IS NOT NULL
    QUALIFY abs(r) >= max(abs(r)) OVER (PARTITION BY part) - 1e-12
)
SELECT part AS industry, measure_a, measure_b, n, r
FROM leaders
QUALIFY row_number() OVER (PARTITION BY part ORDER BY i, j) = 1
