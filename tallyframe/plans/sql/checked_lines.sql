-- The data lines of the export, each with the reason against it, if any.
WITH lines AS ({{export_fields}}),
columns AS (SELECT row_number() OVER () AS place, column_name, column_type FROM (DESCRIBE survey_responses)),
unfit AS (
    SELECT line_id, arg_min(column_name, place) AS first_unfit
    FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM lines)
    JOIN columns USING (place)
    WHERE field IS NOT NULL AND NOT CASE
        WHEN column_type = 'BIGINT'
            THEN regexp_full_match(field, ' *[+-]?\d+ *') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN column_type = 'DOUBLE' THEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        WHEN column_type = 'VARCHAR' THEN true
        ELSE length(field) = 19 AND try_strptime(field, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    END
    GROUP BY line_id
)
SELECT lines.*,
    CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) > 43 THEN 'too_many_fields'
        WHEN first_unfit IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN reason = 'bad_value' THEN first_unfit END AS bad_column
FROM lines LEFT JOIN unfit USING (line_id)
