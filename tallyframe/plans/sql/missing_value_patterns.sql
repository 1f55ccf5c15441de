WITH patterns AS (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (cell IS NULL), '') AS missing_columns,
        (count(*) - count(cell))::INT AS columns_missing
    FROM ({{text_cells}})
    GROUP BY row_id
)
SELECT missing_columns, columns_missing, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM patterns
GROUP BY missing_columns, columns_missing
