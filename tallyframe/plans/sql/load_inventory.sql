WITH clean AS ({{clean_responses}})
SELECT 'etl' AS store, 'clean' AS table_name, count(*) AS row_count, 44 AS column_count FROM clean
UNION ALL SELECT 'elt', 'clean', count(*), 44 FROM clean
UNION ALL SELECT 'elt', 'raw', count(*), 43 FROM survey_responses
