WITH capped AS ({{sensitivity_capped_view}}),
cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM capped UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_investment_per_employee, annual_revenue_usd_millions_capped, num_employees_capped,
        ai_investment_per_employee_capped
    ))
)
SELECT measure, value, if(value < whisker_low, 'low', 'high') AS side, count(*) AS row_count
FROM cells JOIN ({{box_summaries}}) USING (measure)
WHERE value NOT BETWEEN whisker_low AND whisker_high
GROUP BY ALL
