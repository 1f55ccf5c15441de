SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS level_code,
    count(*) AS row_count
FROM survey_responses UNPIVOT (level FOR column_name IN (
    country, region, industry, company_size, quarter, ai_adoption_stage, ai_primary_tool, ai_use_case,
    company_age_group, data_privacy_level, ai_ethics_committee, survey_source, data_collection_method
))
GROUP BY column_name, level
