SELECT response_id, company_id, ai_investment_per_employee AS reported,
    annual_revenue_usd_millions * 1e6 * ai_budget_percentage / 100 / nullif(num_employees, 0) AS recomputed
FROM ({{raw_responses}})
WHERE {{has_investment_mismatch}}
