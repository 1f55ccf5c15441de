WITH valid AS (
    SELECT *, industry IS NOT NULL AND company_size IS NOT NULL AS has_peers
    FROM ({{raw_responses}})
    WHERE NOT {{is_invalid}}
),
filled AS (
    SELECT response_id, industry, company_size,
        list_count([ai_maturity_score, employee_satisfaction_score, customer_satisfaction]) AS given,
        coalesce(
            ai_maturity_score,
            median(ai_maturity_score) FILTER (has_peers) OVER peers,
            median(ai_maturity_score) OVER ()
        ) AS ai_maturity_score,
        coalesce(
            employee_satisfaction_score,
            median(employee_satisfaction_score) FILTER (has_peers) OVER peers,
            median(employee_satisfaction_score) OVER ()
        ) AS employee_satisfaction_score,
        coalesce(
            customer_satisfaction,
            median(customer_satisfaction) FILTER (has_peers) OVER peers,
            median(customer_satisfaction) OVER ()
        ) AS customer_satisfaction
    FROM valid
    WINDOW peers AS (PARTITION BY industry, company_size)
)
SELECT * EXCLUDE (given),
    (list_count([ai_maturity_score, employee_satisfaction_score, customer_satisfaction]) - given)::INT AS cells_filled
FROM filled
