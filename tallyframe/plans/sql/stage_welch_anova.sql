-- The tail is the beta density, with x = sin(angle)^2, integrated by Simpson's rule.
WITH clean AS ({{clean_responses}}),
cells AS (
    SELECT ai_adoption_stage, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_maturity_score, ai_training_hours, productivity_change_percent, employee_satisfaction_score,
        cost_reduction_percent
    ))
),
stages AS (
    SELECT measure, count(value) AS size, avg(value) AS mean, size / var_samp(value) AS weight,
        weight / sum(weight) OVER (PARTITION BY measure) AS share,
        sum(weight * mean) OVER (PARTITION BY measure) / sum(weight) OVER (PARTITION BY measure) AS centre
    FROM cells
    WHERE ai_adoption_stage IN ('none', 'pilot', 'partial', 'full')
    GROUP BY measure, ai_adoption_stage
    HAVING min(value) < max(value)
),
tests AS (
    SELECT measure, count(size) AS k, coalesce(sum(size), 0)::BIGINT AS n, if(k > 1, k - 1, NULL) AS d1,
        d1 * (k + 1) / (3 * sum(pow(1 - share, 2) / (size - 1))) AS d2,
        sum(weight * pow(mean - centre, 2)) / d1 / (1 + 2 * (k - 2) / (3 * d2)) AS f,
        atan(sqrt(f * d1 / d2)) AS angle, least(pi() / 2 - angle, 14 / sqrt(d2)) / 20000 AS step
    FROM (SELECT DISTINCT measure FROM cells) LEFT JOIN stages USING (measure)
    GROUP BY measure
),
tails AS (
    SELECT measure,
        sum(if(i IN (0, 20000), 1, 2 + 2 * (i % 2)) * step / 3
            * pow(sin(angle + i * step), d1 - 1) * pow(abs(cos(angle + i * step)), d2 - 1)
            * 2 * exp(lgamma((d1 + d2) / 2) - lgamma(d1 / 2) - lgamma(d2 / 2))) AS p
    FROM (SELECT *, unnest(range(20001)) AS i FROM tests)
    GROUP BY measure
)
SELECT measure, k AS groups, n, f AS f_statistic, d1 AS dof_between, d2 AS dof_within,
    if(p < 1e-12, 0, p) AS p_value, p < 0.05 AS reject_null
FROM tests JOIN tails USING (measure)
