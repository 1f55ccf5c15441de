SELECT file_name, count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows,
    min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM (
    SELECT *, CASE WHEN reason IS NULL THEN try_cast(fields[5] || '+00' AS TIMESTAMPTZ) END AS submitted_at
    FROM ({{checked_lines}})
)
GROUP BY file_name
