WITH clean AS ({{clean_responses}}),
cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_adoption_rate, ai_maturity_score, employee_satisfaction_score, productivity_change_percent
    ))
),
described AS (
    SELECT measure, {{description}},
        CASE WHEN count(value) > 2 THEN if(min(value) = max(value), 0, skewness(value)) END AS skewness
    FROM cells
    GROUP BY measure
)
SELECT *, round_even(skewness * 100, 0) / 100 AS skewness_rounded FROM described
