WITH columns AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
        CASE
            WHEN column_name IN (
                'country', 'region', 'industry', 'company_size', 'quarter', 'ai_adoption_stage',
                'ai_primary_tool', 'ai_use_case', 'company_age_group', 'data_privacy_level',
                'ai_ethics_committee', 'survey_source', 'data_collection_method'
            ) THEN 'category'
            WHEN column_type = 'BIGINT' THEN 'integer'
            WHEN column_type = 'DOUBLE' THEN 'float'
            WHEN column_type = 'VARCHAR' THEN 'text'
            ELSE 'timestamp'
        END AS kind
    FROM (DESCRIBE survey_responses)
)
SELECT column_name, position, kind, (count(*) OVER (PARTITION BY kind))::INT AS columns_of_kind, non_null_count,
    (SELECT count(*) FROM survey_responses) AS row_count
FROM columns JOIN ({{present_counts}}) USING (column_name)
