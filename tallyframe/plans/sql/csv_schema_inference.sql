WITH header AS (SELECT string_split(line, ',') AS names FROM export_lines WHERE line_no = 1 LIMIT 1),
cells AS (
    SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM ({{export_fields}})
    WHERE len(fields) <= (SELECT len(names) FROM header)
),
counts AS (
    SELECT position, column_name, count(field) AS present_count,
        count(*) FILTER (NOT regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
            AS non_numeric_count,
        count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, ' *[+-]?\d+ *')) AS integers
    FROM (SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM header)
    LEFT JOIN cells USING (position)
    GROUP BY ALL
)
SELECT position::INT AS position, column_name,
    CASE WHEN non_numeric_count > 0 THEN 'string' WHEN integers > 0 AND integers = present_count THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    present_count, non_numeric_count
FROM counts
