SELECT response_id, annual_revenue_usd_millions, num_employees,
    annual_revenue_usd_millions * 1e6 / nullif(num_employees, 0) AS revenue_per_employee
FROM ({{raw_responses}})
