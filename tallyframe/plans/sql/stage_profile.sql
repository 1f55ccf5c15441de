WITH clean AS ({{clean_responses}}),
cells AS (
    SELECT ai_adoption_stage, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_maturity_score, ai_training_hours, productivity_change_percent, employee_satisfaction_score,
        cost_reduction_percent
    ))
),
means AS (
    SELECT ai_adoption_stage, measure, if(min(value) = max(value), min(value), avg(value)) AS mean
    FROM cells
    WHERE ai_adoption_stage IS NOT NULL
    GROUP BY ALL
)
SELECT ai_adoption_stage, measure,
    CASE ai_adoption_stage
        WHEN 'none' THEN 'No adoption' WHEN 'pilot' THEN 'Pilot'
        WHEN 'partial' THEN 'Partial rollout' WHEN 'full' THEN 'Fully scaled'
    END AS stage_label,
    mean, (mean - avg(mean) OVER stages) / nullif(stddev_samp(mean) OVER stages, 0) AS z
FROM means
WINDOW stages AS (PARTITION BY measure)
