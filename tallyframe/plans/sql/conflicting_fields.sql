SELECT column_name, count(*) FILTER (versions > 1) AS conflicting_ids
FROM (
    SELECT id, column_name, count(*) AS versions
    FROM (SELECT DISTINCT id, column_name, cell FROM ({{text_cells}}))
    GROUP BY id, column_name
)
WHERE column_name <> 'response_id'
GROUP BY column_name
