WITH raw AS ({{csv_export_load}}) SELECT * FROM ({{clean_rows}})
