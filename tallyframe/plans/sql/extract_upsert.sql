WITH versions AS (
    SELECT *, 'survey_responses' AS origin FROM ({{raw_responses}})
    UNION ALL SELECT *, 'later_extract' FROM ({{later_responses}})
)
{{newest_versions}}
