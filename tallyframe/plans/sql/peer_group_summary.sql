WITH clean AS ({{clean_responses}}),
cells AS (
    SELECT industry, company_size, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, num_employees, ai_investment_per_employee
    ))
)
SELECT industry, company_size, measure, {{description}}
FROM cells
WHERE industry IS NOT NULL AND company_size IS NOT NULL
GROUP BY ALL
