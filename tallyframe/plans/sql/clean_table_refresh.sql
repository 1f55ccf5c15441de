WITH old AS (
    WITH versions AS (SELECT *, 'survey_responses' AS origin FROM ({{raw_responses}})),
    raw AS (SELECT * EXCLUDE (origin) FROM ({{newest_versions}}))
    SELECT * FROM ({{clean_rows}})
),
new AS (WITH raw AS (SELECT * EXCLUDE (origin) FROM ({{extract_upsert}})) SELECT * FROM ({{clean_rows}}))
SELECT survey_year, quarter,
    count(*) FILTER (part = 'old') AS rows_before, count(*) FILTER (part = 'new') AS rows_after,
    count(*) FILTER (part = 'added') AS rows_added, count(*) FILTER (part = 'removed') AS rows_removed
FROM (
    SELECT 'old' AS part, * FROM old
    UNION ALL SELECT 'new', * FROM new
    UNION ALL SELECT 'added', * FROM (FROM new EXCEPT FROM old)
    UNION ALL SELECT 'removed', * FROM (FROM old EXCEPT FROM new)
)
GROUP BY ALL
