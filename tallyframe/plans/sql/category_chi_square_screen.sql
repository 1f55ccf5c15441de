WITH names AS (
    SELECT unnest([
        'country', 'region', 'industry', 'company_size', 'quarter', 'ai_primary_tool', 'ai_use_case',
        'company_age_group', 'data_privacy_level', 'ai_ethics_committee', 'survey_source',
        'data_collection_method'
    ]) AS column_name
),
levels AS ({{high_adoption_by_category}})
SELECT * FROM ({{chi_square_tests}})
