-- A select list: all response columns, with NaN as null.
* REPLACE (
    if(isnan(annual_revenue_usd_millions), NULL, annual_revenue_usd_millions) AS annual_revenue_usd_millions,
    if(isnan(ai_adoption_rate), NULL, ai_adoption_rate) AS ai_adoption_rate,
    if(isnan(ai_maturity_score), NULL, ai_maturity_score) AS ai_maturity_score,
    if(isnan(ai_training_hours), NULL, ai_training_hours) AS ai_training_hours,
    if(isnan(ai_budget_percentage), NULL, ai_budget_percentage) AS ai_budget_percentage,
    if(isnan(ai_investment_per_employee), NULL, ai_investment_per_employee) AS ai_investment_per_employee,
    if(isnan(project_failure_percent), NULL, project_failure_percent) AS project_failure_percent,
    if(isnan(remote_staff_percent), NULL, remote_staff_percent) AS remote_staff_percent,
    if(isnan(tasks_automated_percent), NULL, tasks_automated_percent) AS tasks_automated_percent,
    if(isnan(hours_saved_weekly), NULL, hours_saved_weekly) AS hours_saved_weekly,
    if(isnan(productivity_change_percent), NULL, productivity_change_percent) AS productivity_change_percent,
    if(isnan(revenue_growth_percent), NULL, revenue_growth_percent) AS revenue_growth_percent,
    if(isnan(cost_reduction_percent), NULL, cost_reduction_percent) AS cost_reduction_percent,
    if(isnan(employee_satisfaction_score), NULL, employee_satisfaction_score) AS employee_satisfaction_score,
    if(isnan(customer_satisfaction), NULL, customer_satisfaction) AS customer_satisfaction
)
