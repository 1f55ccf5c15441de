-- Cleans the table named raw.
WITH valid AS (SELECT * FROM raw WHERE NOT {{is_invalid}})
SELECT DISTINCT
    * EXCLUDE (response_id) REPLACE (
        coalesce(ai_maturity_score, median(ai_maturity_score) OVER ())
            AS ai_maturity_score,
        coalesce(employee_satisfaction_score, median(employee_satisfaction_score) OVER ())
            AS employee_satisfaction_score,
        coalesce(customer_satisfaction, median(customer_satisfaction) OVER ())
            AS customer_satisfaction
    ),
    annual_revenue_usd_millions * 1e6 / num_employees AS revenue_per_employee,
    coalesce(ai_adoption_stage IN ('partial', 'full'), false) AS high_adoption
FROM valid
