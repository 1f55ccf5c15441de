WITH counts AS (SELECT *, (SELECT count(*) FROM survey_responses) AS all_rows FROM ({{present_counts}}))
SELECT column_name, all_rows - non_null_count AS missing_count, 1e2 * missing_count / all_rows AS missing_percent,
    (row_number() OVER (ORDER BY non_null_count, column_name))::INT AS position
FROM counts
WHERE non_null_count < all_rows
