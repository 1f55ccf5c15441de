WITH stages AS (
    SELECT company_id, period, ai_adoption_stage AS stage
    FROM ({{panel_rows}})
    WHERE ai_adoption_stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, period ORDER BY submitted_at DESC NULLS LAST, stage) = 1
)
SELECT a.stage AS from_stage, b.stage AS to_stage, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.stage) AS share
FROM stages AS a JOIN stages AS b ON a.company_id = b.company_id AND a.period + 1 = b.period
GROUP BY a.stage, b.stage
