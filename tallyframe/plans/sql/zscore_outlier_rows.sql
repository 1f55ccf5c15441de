SELECT company_id, survey_year, quarter, ai_investment_per_employee,
    (ai_investment_per_employee - avg(ai_investment_per_employee) OVER ())
        / nullif(stddev_samp(ai_investment_per_employee) OVER (), 0) AS z
FROM ({{clean_responses}})
QUALIFY abs(z) > 3
