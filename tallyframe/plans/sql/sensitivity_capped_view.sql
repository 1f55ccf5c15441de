WITH clean AS ({{clean_responses}}), fences AS ({{fences}})
SELECT *,
    (SELECT least(greatest(annual_revenue_usd_millions, lower_fence), upper_fence) FROM fences
     WHERE measure = 'annual_revenue_usd_millions' AND annual_revenue_usd_millions IS NOT NULL
    ) AS annual_revenue_usd_millions_capped,
    (SELECT least(greatest(num_employees, lower_fence), upper_fence) FROM fences
     WHERE measure = 'num_employees' AND num_employees IS NOT NULL
    ) AS num_employees_capped,
    (SELECT least(greatest(ai_investment_per_employee, lower_fence), upper_fence) FROM fences
     WHERE measure = 'ai_investment_per_employee' AND ai_investment_per_employee IS NOT NULL
    ) AS ai_investment_per_employee_capped
FROM clean
