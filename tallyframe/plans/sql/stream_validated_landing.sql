SELECT response_id, company_id, if({{is_invalid}}, 'quarantined', 'accepted') AS status,
    CASE WHEN status = 'accepted' THEN annual_revenue_usd_millions * 1e6 / num_employees END AS revenue_per_employee,
    CASE WHEN status = 'accepted' THEN coalesce(ai_adoption_stage IN ('partial', 'full'), false) END AS high_adoption
FROM ({{raw_responses}})
