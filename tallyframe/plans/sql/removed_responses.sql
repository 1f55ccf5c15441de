WITH raw AS ({{raw_responses}}),
filled AS (
    SELECT * REPLACE (
        coalesce(ai_maturity_score, median(ai_maturity_score) OVER ())
            AS ai_maturity_score,
        coalesce(employee_satisfaction_score, median(employee_satisfaction_score) OVER ())
            AS employee_satisfaction_score,
        coalesce(customer_satisfaction, median(customer_satisfaction) OVER ())
            AS customer_satisfaction
    )
    FROM raw
    WHERE NOT {{is_invalid}}
),
sets AS (SELECT * EXCLUDE (response_id), list(response_id ORDER BY response_id) AS ids FROM filled GROUP BY ALL)
SELECT response_id, reason, kept_as, count(*) AS rows_removed
FROM (
    SELECT unnest(ids[2:]) AS response_id, 'repeat' AS reason, ids[1] AS kept_as FROM sets
    UNION ALL SELECT response_id, 'invalid', NULL FROM raw WHERE {{is_invalid}}
)
GROUP BY ALL
