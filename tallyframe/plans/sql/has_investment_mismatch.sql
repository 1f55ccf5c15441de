coalesce(
    CASE WHEN num_employees = 0
        THEN annual_revenue_usd_millions * ai_budget_percentage <> 0 AND ai_investment_per_employee IS NOT NULL
        ELSE abs(annual_revenue_usd_millions * 1e6 * ai_budget_percentage / 100 / num_employees
                 - ai_investment_per_employee) > 1
    END,
    false
)
