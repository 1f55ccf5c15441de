WITH raw AS ({{raw_responses}}) SELECT * FROM ({{clean_rows}})
