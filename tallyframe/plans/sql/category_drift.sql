WITH names AS (
    SELECT unnest([
        'country', 'region', 'industry', 'company_size', 'quarter', 'ai_adoption_stage', 'ai_primary_tool',
        'ai_use_case', 'company_age_group', 'data_privacy_level', 'ai_ethics_committee', 'survey_source',
        'data_collection_method'
    ]) AS column_name
),
extracts AS (SELECT false AS is_new, * FROM survey_responses UNION ALL SELECT true, * FROM later_extract),
levels AS (
    SELECT column_name, level, count(*) AS row_count, count(*) FILTER (is_new) AS high_count
    FROM extracts UNPIVOT (level FOR column_name IN (
        country, region, industry, company_size, quarter, ai_adoption_stage, ai_primary_tool, ai_use_case,
        company_age_group, data_privacy_level, ai_ethics_committee, survey_source, data_collection_method
    ))
    GROUP BY column_name, level
)
SELECT * RENAME (reject_null AS shifted) FROM ({{chi_square_tests}})
