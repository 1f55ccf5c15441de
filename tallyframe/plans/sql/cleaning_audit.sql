WITH raw AS ({{raw_responses}}), clean AS ({{clean_rows}})
SELECT (SELECT count(*) FROM raw) AS raw_rows, 43 AS raw_columns,
    (SELECT count(*) FROM clean) AS clean_rows, 44 AS clean_columns,
    (SELECT count(*) FROM raw) - count(*) AS invalid_removed,
    count(*) - (SELECT count(*) FROM clean) AS duplicates_removed,
    median(ai_maturity_score) AS maturity_fill,
    median(employee_satisfaction_score) AS employee_fill,
    median(customer_satisfaction) AS customer_fill,
    if(count(ai_maturity_score) > 0, count(*) - count(ai_maturity_score), 0)
        + if(count(employee_satisfaction_score) > 0, count(*) - count(employee_satisfaction_score), 0)
        + if(count(customer_satisfaction) > 0, count(*) - count(customer_satisfaction), 0) AS cells_filled,
    0::BIGINT AS duplicates_left, false AS has_response_id, true AS has_revenue_per_employee
FROM raw
WHERE NOT {{is_invalid}}
