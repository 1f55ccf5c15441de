SELECT survey_year, quarter, company_size, count(*) AS row_count,
    count(*) FILTER (ai_adoption_stage IN ('partial', 'full')) AS high_count, high_count / row_count AS rate
FROM ({{stream_distinct_responses}})
WHERE NOT {{is_invalid}} AND survey_year IS NOT NULL AND quarter IS NOT NULL AND company_size IS NOT NULL
GROUP BY survey_year, quarter, company_size
