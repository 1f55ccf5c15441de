-- The data lines of the export with their fields, which are null as a whole if quoting is broken.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM export_lines
    WHERE line_no > 1 AND line <> ''
)
SELECT * REPLACE ([
    CASE WHEN field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
        'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN field END
    FOR field IN fields
] AS fields)
FROM split
