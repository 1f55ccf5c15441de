-- Welch's test on the table cells(measure, is_high, value). The tail of t is integrated by Simpson's rule.
WITH sides AS (
    SELECT measure,
        count(value) FILTER (is_high) AS n_high, count(value) FILTER (NOT is_high) AS n_low,
        avg(value) FILTER (is_high) AS mean_high, avg(value) FILTER (NOT is_high) AS mean_low,
        var_samp(value) FILTER (is_high) / n_high AS a, var_samp(value) FILTER (NOT is_high) / n_low AS b
    FROM cells
    GROUP BY measure
),
tests AS (
    SELECT *,
        CASE WHEN a + b > 0 THEN (mean_high - mean_low) / sqrt(a + b) END AS t_statistic,
        CASE WHEN a + b > 0 THEN (a + b) * (a + b) / (a * a / (n_high - 1) + b * b / (n_low - 1)) END AS dof,
        atan(abs(t_statistic) / sqrt(dof)) AS angle,
        least(pi() / 2 - angle, 12 / sqrt(dof)) / 20000 AS step
    FROM sides
),
tails AS (
    SELECT measure,
        sum(if(i IN (0, 20000), 1, 2 + 2 * (i % 2)) * step / 3 * pow(abs(cos(angle + i * step)), dof - 1)
            * 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi())) AS p
    FROM (SELECT *, unnest(range(20001)) AS i FROM tests)
    GROUP BY measure
)
SELECT measure, n_high, n_low, mean_high, mean_low, t_statistic, dof,
    if(p < 1e-12, 0, p) AS p_value, p < 0.05 AS reject_null
FROM tests JOIN tails USING (measure)
