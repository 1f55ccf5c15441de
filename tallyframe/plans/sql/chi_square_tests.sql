-- Tests the table levels for each row of the table names. The tail is integrated by Simpson's rule.
WITH tests AS (
    SELECT column_name, coalesce(sum(observed), 0)::BIGINT AS n,
        CASE WHEN n > 0 THEN (count(DISTINCT level) - 1) * (count(DISTINCT high_adoption) - 1) END AS dof,
        CASE dof
            WHEN 0 THEN 0
            WHEN 1 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
            ELSE sum(pow(observed - expected, 2) / expected)
        END AS chi2
    FROM names LEFT JOIN ({{crosstabs}}) USING (column_name)
    GROUP BY column_name
),
nodes AS (
    SELECT *, (sqrt(dof) + 12) / 20000 AS step, greatest(sqrt(chi2) + i * step, 1e-300) AS u
    FROM (SELECT *, unnest(range(20001)) AS i FROM tests WHERE dof > 0)
),
tails AS (
    SELECT column_name,
        sum(if(i IN (0, 20000), 1, 2 + 2 * (i % 2)) * step / 3
            * exp((dof - 1) * ln(u) - u * u / 2 - (dof / 2 - 1) * ln(2) - lgamma(dof / 2))) AS p
    FROM nodes
    GROUP BY column_name
)
SELECT column_name, n, chi2, dof, CASE WHEN dof = 0 THEN 1 WHEN p < 1e-12 THEN 0 ELSE p END AS p_value,
    p_value < 0.05 AS reject_null
FROM tests LEFT JOIN tails USING (column_name)
