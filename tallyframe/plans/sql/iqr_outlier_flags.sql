WITH clean AS ({{clean_responses}}), fences AS ({{fences}}),
flags AS (
    SELECT company_id, survey_year, quarter, annual_revenue_usd_millions, num_employees, ai_investment_per_employee,
        (SELECT coalesce(annual_revenue_usd_millions NOT BETWEEN lower_fence AND upper_fence, false)
         FROM fences WHERE measure = 'annual_revenue_usd_millions') AS revenue_flag,
        (SELECT coalesce(num_employees NOT BETWEEN lower_fence AND upper_fence, false)
         FROM fences WHERE measure = 'num_employees') AS employees_flag,
        (SELECT coalesce(ai_investment_per_employee NOT BETWEEN lower_fence AND upper_fence, false)
         FROM fences WHERE measure = 'ai_investment_per_employee') AS investment_flag
    FROM clean
)
SELECT *, revenue_flag OR employees_flag OR investment_flag AS any_flag FROM flags
