SELECT ai_adoption_stage, count(high_adoption) AS row_count,
    (row_number() OVER (ORDER BY row_count DESC, ai_adoption_stage))::INT AS position
FROM (SELECT DISTINCT ai_adoption_stage FROM survey_responses WHERE ai_adoption_stage IS NOT NULL)
LEFT JOIN ({{clean_responses}}) USING (ai_adoption_stage)
GROUP BY ai_adoption_stage
