WITH clean AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{clean_responses}})),
answers AS (
    SELECT row_id, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, num_employees, ai_investment_per_employee, ai_maturity_score,
        productivity_change_percent
    ))
),
cells AS (
    SELECT row_id, 0 AS part, measure,
        rank() OVER (PARTITION BY measure ORDER BY answer)
            + (count(*) OVER (PARTITION BY measure, answer) - 1) / 2 AS value
    FROM (SELECT row_id, measure, value AS answer FROM answers QUALIFY count(value) OVER (PARTITION BY row_id) = 5)
),
names AS (SELECT DISTINCT measure FROM answers),
pairs AS (SELECT measure AS measure_a, unnest((SELECT list(measure) FROM names)) AS measure_b FROM names)
SELECT measure_a, measure_b, coalesce(n, 0) AS n, r, round_even(r * 100, 0) / 100 AS r_rounded
FROM pairs LEFT JOIN ({{pair_correlations}}) USING (measure_a, measure_b)
