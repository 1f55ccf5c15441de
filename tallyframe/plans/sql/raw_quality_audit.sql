WITH raw AS ({{raw_responses}}),
cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM raw UNPIVOT INCLUDE NULLS (value FOR measure IN (
        num_employees, annual_revenue_usd_millions, ai_adoption_rate, ai_maturity_score
    ))
)
SELECT 'rows' AS check_name, 'all' AS subject, count(*)::DOUBLE AS value FROM raw
UNION ALL SELECT 'duplicate_rows', 'all', (SELECT count(*) FROM raw) - count(*) FROM (SELECT DISTINCT * FROM raw)
UNION ALL SELECT 'duplicate_ids', 'all', count(*) - count(DISTINCT response_id) FROM raw
UNION ALL SELECT 'invalid_rows', 'all', count(*) FROM raw WHERE {{is_invalid}}
UNION ALL SELECT 'investment_mismatches', 'all', count(*) FROM raw WHERE {{has_investment_mismatch}}
UNION ALL SELECT 'missing', column_name, missing_count FROM ({{missing_values}})
UNION ALL SELECT 'min', measure, min(value) FROM cells GROUP BY measure
UNION ALL SELECT 'max', measure, max(value) FROM cells GROUP BY measure
UNION ALL SELECT 'stage_rows', ai_adoption_stage, count(*) FROM raw WHERE ai_adoption_stage IS NOT NULL GROUP BY ALL
