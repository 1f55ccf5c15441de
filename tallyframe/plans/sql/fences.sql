-- The quartile fences of the skewed measures of the table named clean.
WITH cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, num_employees, ai_investment_per_employee
    ))
)
SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cells
GROUP BY measure
