WITH clean AS ({{clean_responses}}), fences AS ({{fences}}), arrivals AS ({{later_responses}}),
cells AS (
    SELECT response_id, company_id, measure, value::DOUBLE AS value
    FROM arrivals UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, num_employees, ai_investment_per_employee
    ))
)
SELECT response_id, company_id, measure, value, if(value < lower_fence, 'low', 'high') AS side,
    if(value < lower_fence, lower_fence, upper_fence) AS fence
FROM cells JOIN fences USING (measure)
WHERE value NOT BETWEEN lower_fence AND upper_fence
