-- Every cell of the raw responses as text.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, response_id AS id, COLUMNS(*)::VARCHAR FROM ({{raw_responses}})
),
columns AS (SELECT row_number() OVER () AS place, column_name, column_type FROM (DESCRIBE survey_responses))
SELECT row_id, id, place, column_name, if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS cell
FROM numbered UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, id))))
JOIN columns USING (column_name)
