WITH capped AS ({{sensitivity_capped_view}}),
cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM capped UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_investment_per_employee, annual_revenue_usd_millions_capped, num_employees_capped,
        ai_investment_per_employee_capped
    ))
),
boxes AS (SELECT measure, {{description}} FROM cells GROUP BY measure),
whiskers AS (
    SELECT measure, n, q1, median, q3,
        least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
    FROM cells JOIN boxes USING (measure)
    GROUP BY measure, n, q1, median, q3
)
SELECT whiskers.*,
    count(*) FILTER (value < whisker_low) AS below_count, count(*) FILTER (value > whisker_high) AS above_count
FROM whiskers JOIN cells USING (measure)
GROUP BY ALL
