WITH steps AS (
    SELECT *, period - lag(period) OVER (PARTITION BY company_id ORDER BY period) AS step
    FROM ({{panel_rows}})
    WHERE company_id IS NOT NULL
)
SELECT company_id,
    arg_min(survey_year || '-' || quarter, period) AS first_period,
    arg_max(survey_year || '-' || quarter, period) AS last_period,
    count(DISTINCT period) AS quarters_answered,
    max(period) - min(period) + 1 - quarters_answered AS quarters_missed,
    greatest(max(step) - 1, 0) AS longest_gap,
    count(*) - quarters_answered AS surplus_rows
FROM steps
GROUP BY company_id
