WITH clean AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{clean_responses}})),
cells AS (
    SELECT row_id, 0 AS part, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        num_employees, annual_revenue_usd_millions, company_age, ai_adoption_rate, ai_maturity_score,
        years_using_ai, tools_used, active_projects, ai_training_hours, ai_budget_percentage,
        ai_investment_per_employee, project_failure_percent, remote_staff_percent, tasks_automated_percent,
        hours_saved_weekly, productivity_change_percent, revenue_growth_percent, cost_reduction_percent,
        jobs_displaced, jobs_created, staff_retrained, employee_satisfaction_score, customer_satisfaction,
        revenue_per_employee
    ))
)
SELECT measure_a, measure_b, n, r,
    (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, measure_a, measure_b))::INT AS position
FROM ({{pair_correlations}})
WHERE measure_a < measure_b
