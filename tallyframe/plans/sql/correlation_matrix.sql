WITH clean AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{clean_responses}})),
cells AS (
    SELECT row_id, 0 AS part, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_adoption_rate, ai_maturity_score, ai_training_hours, ai_budget_percentage,
        productivity_change_percent, employee_satisfaction_score, revenue_growth_percent
    ))
)
SELECT measure_a, measure_b, n, r, round_even(r * 100, 0) / 100 AS r_rounded FROM ({{pair_correlations}})
