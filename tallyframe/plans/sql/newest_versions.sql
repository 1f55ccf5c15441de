-- The winning row of each response in the table named versions.
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY response_id
    ORDER BY submitted_at DESC NULLS LAST, origin = 'later_extract' DESC,
        company_id DESC, survey_year DESC, quarter DESC, submitted_at DESC, country DESC, region DESC,
        industry DESC, company_size DESC, num_employees DESC, annual_revenue_usd_millions DESC,
        founded_year DESC, company_age DESC, company_age_group DESC, ai_adoption_stage DESC,
        ai_adoption_rate DESC, ai_maturity_score DESC, years_using_ai DESC, ai_primary_tool DESC,
        ai_use_case DESC, tools_used DESC, active_projects DESC, ai_training_hours DESC,
        ai_budget_percentage DESC, ai_investment_per_employee DESC, data_privacy_level DESC,
        ai_ethics_committee DESC, project_failure_percent DESC, remote_staff_percent DESC,
        tasks_automated_percent DESC, hours_saved_weekly DESC, productivity_change_percent DESC,
        revenue_growth_percent DESC, cost_reduction_percent DESC, jobs_displaced DESC, jobs_created DESC,
        staff_retrained DESC, employee_satisfaction_score DESC, customer_satisfaction DESC, survey_source DESC,
        data_collection_method DESC, respondent_role DESC, remarks DESC
) = 1
