WITH raw AS ({{later_responses}}), clean AS ({{clean_rows}})
SELECT table_name, survey_year, quarter, count(*) AS row_count, avg(ai_maturity_score) AS mean_maturity
FROM (SELECT 'raw' AS table_name, * FROM raw UNION ALL BY NAME SELECT 'clean' AS table_name, * FROM clean)
GROUP BY ALL
