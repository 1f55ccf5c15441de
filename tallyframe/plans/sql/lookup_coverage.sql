WITH answered AS (
    SELECT column_name, key_value, count(*) AS responses
    FROM survey_responses UNPIVOT (key_value FOR column_name IN (country, industry))
    GROUP BY ALL
),
listed AS (
    SELECT 'country' AS column_name, country AS key_value FROM country_index
    UNION ALL SELECT 'industry', industry FROM industry_benchmarks
)
SELECT column_name, key_value, 'not_in_lookup' AS status, responses AS row_count
FROM answered ANTI JOIN listed USING (column_name, key_value)
UNION ALL
SELECT column_name, key_value, 'no_responses', 0 FROM listed ANTI JOIN answered USING (column_name, key_value)
