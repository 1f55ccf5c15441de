SELECT company_id, response_id, submitted_at, ai_adoption_stage, ai_maturity_score,
    count(*) OVER (PARTITION BY company_id) AS responses_seen
FROM ({{raw_responses}})
WHERE NOT {{is_invalid}} AND company_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id
    ORDER BY submitted_at DESC NULLS LAST, response_id DESC, ai_adoption_stage DESC NULLS LAST,
        ai_maturity_score DESC NULLS LAST
) = 1
