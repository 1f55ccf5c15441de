WITH clean AS ({{clean_responses}})
SELECT column_name, level, count(*) AS row_count, count(*) FILTER (high_adoption) AS high_count,
    high_count / row_count AS rate
FROM clean UNPIVOT (level FOR column_name IN (
    country, region, industry, company_size, quarter, ai_primary_tool, ai_use_case, company_age_group,
    data_privacy_level, ai_ethics_committee, survey_source, data_collection_method
))
GROUP BY column_name, level
