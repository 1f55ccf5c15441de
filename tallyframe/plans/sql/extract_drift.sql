WITH extracts AS (
    SELECT false AS is_high, * FROM ({{raw_responses}}) UNION ALL SELECT true, * FROM ({{later_responses}})
),
cells AS (
    SELECT is_high, measure, value::DOUBLE AS value
    FROM extracts UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, ai_adoption_rate, ai_maturity_score, ai_training_hours,
        ai_budget_percentage, ai_investment_per_employee, project_failure_percent, remote_staff_percent,
        tasks_automated_percent, hours_saved_weekly, productivity_change_percent, revenue_growth_percent,
        cost_reduction_percent, employee_satisfaction_score, customer_satisfaction
    ))
),
gaps AS (
    SELECT measure,
        100 * avg((value IS NULL)::INT) FILTER (NOT is_high) AS missing_percent_old,
        100 * avg((value IS NULL)::INT) FILTER (is_high) AS missing_percent_new
    FROM cells
    GROUP BY measure
)
SELECT gaps.*, mean_low AS mean_old, mean_high AS mean_new, t_statistic, dof, p_value, reject_null AS shifted
FROM gaps JOIN ({{welch_tests}}) USING (measure)
