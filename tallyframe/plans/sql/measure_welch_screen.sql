WITH clean AS ({{clean_responses}}),
cells AS (
    SELECT high_adoption AS is_high, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        num_employees, annual_revenue_usd_millions, company_age, ai_adoption_rate, ai_maturity_score,
        years_using_ai, tools_used, active_projects, ai_training_hours, ai_budget_percentage,
        ai_investment_per_employee, project_failure_percent, remote_staff_percent, tasks_automated_percent,
        hours_saved_weekly, productivity_change_percent, revenue_growth_percent, cost_reduction_percent,
        jobs_displaced, jobs_created, staff_retrained, employee_satisfaction_score, customer_satisfaction,
        revenue_per_employee
    ))
)
SELECT * FROM ({{welch_tests}})
