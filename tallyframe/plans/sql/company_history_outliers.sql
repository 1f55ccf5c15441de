SELECT company_id, survey_year, quarter, annual_revenue_usd_millions,
    quantile_cont(annual_revenue_usd_millions, 0.25) OVER company AS q1,
    quantile_cont(annual_revenue_usd_millions, 0.75) OVER company AS q3
FROM ({{clean_responses}})
WHERE company_id IS NOT NULL
WINDOW company AS (PARTITION BY company_id)
QUALIFY annual_revenue_usd_millions NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
