SELECT company_id, company_age, years_using_ai, ai_adoption_rate, ai_adoption_stage,
    coalesce(years_using_ai > company_age, false) AS years_exceed_age,
    coalesce(num_employees <= 0, false) AS bad_employees,
    coalesce(annual_revenue_usd_millions <= 0, false) AS bad_revenue
FROM ({{raw_responses}})
WHERE {{is_invalid}}
