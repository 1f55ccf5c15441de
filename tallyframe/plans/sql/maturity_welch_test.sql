WITH cells AS (
    SELECT 'maturity' AS measure, high_adoption AS is_high, ai_maturity_score AS value FROM ({{clean_responses}})
)
SELECT * EXCLUDE (measure) FROM ({{welch_tests}})
