SELECT
    try_cast(fields[1] AS BIGINT) AS response_id,
    try_cast(fields[2] AS BIGINT) AS company_id,
    try_cast(fields[3] AS BIGINT) AS survey_year,
    fields[4] AS quarter,
    try_cast(fields[5] || '+00' AS TIMESTAMPTZ) AS submitted_at,
    fields[6] AS country,
    fields[7] AS region,
    fields[8] AS industry,
    fields[9] AS company_size,
    try_cast(fields[10] AS BIGINT) AS num_employees,
    try_cast(fields[11] AS DOUBLE) AS annual_revenue_usd_millions,
    try_cast(fields[12] AS BIGINT) AS founded_year,
    try_cast(fields[13] AS BIGINT) AS company_age,
    fields[14] AS company_age_group,
    fields[15] AS ai_adoption_stage,
    try_cast(fields[16] AS DOUBLE) AS ai_adoption_rate,
    try_cast(fields[17] AS DOUBLE) AS ai_maturity_score,
    try_cast(fields[18] AS BIGINT) AS years_using_ai,
    fields[19] AS ai_primary_tool,
    fields[20] AS ai_use_case,
    try_cast(fields[21] AS BIGINT) AS tools_used,
    try_cast(fields[22] AS BIGINT) AS active_projects,
    try_cast(fields[23] AS DOUBLE) AS ai_training_hours,
    try_cast(fields[24] AS DOUBLE) AS ai_budget_percentage,
    try_cast(fields[25] AS DOUBLE) AS ai_investment_per_employee,
    fields[26] AS data_privacy_level,
    fields[27] AS ai_ethics_committee,
    try_cast(fields[28] AS DOUBLE) AS project_failure_percent,
    try_cast(fields[29] AS DOUBLE) AS remote_staff_percent,
    try_cast(fields[30] AS DOUBLE) AS tasks_automated_percent,
    try_cast(fields[31] AS DOUBLE) AS hours_saved_weekly,
    try_cast(fields[32] AS DOUBLE) AS productivity_change_percent,
    try_cast(fields[33] AS DOUBLE) AS revenue_growth_percent,
    try_cast(fields[34] AS DOUBLE) AS cost_reduction_percent,
    try_cast(fields[35] AS BIGINT) AS jobs_displaced,
    try_cast(fields[36] AS BIGINT) AS jobs_created,
    try_cast(fields[37] AS BIGINT) AS staff_retrained,
    try_cast(fields[38] AS DOUBLE) AS employee_satisfaction_score,
    try_cast(fields[39] AS DOUBLE) AS customer_satisfaction,
    fields[40] AS survey_source,
    fields[41] AS data_collection_method,
    fields[42] AS respondent_role,
    fields[43] AS remarks
FROM ({{checked_lines}})
WHERE reason IS NULL
