coalesce(years_using_ai > company_age OR num_employees <= 0 OR annual_revenue_usd_millions <= 0, false)
