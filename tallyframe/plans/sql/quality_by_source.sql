WITH raw AS ({{raw_responses}}),
copies AS (SELECT *, count(*) AS copies FROM raw GROUP BY ALL),
answers AS (SELECT * EXCLUDE (response_id, copies), sum(copies) AS all_copies, count(*) AS ids FROM copies GROUP BY ALL)
SELECT survey_source, data_collection_method, sum(all_copies)::BIGINT AS row_count,
    sum(if({{is_invalid}}, all_copies, 0))::BIGINT AS invalid_rows,
    sum(all_copies - ids)::BIGINT AS duplicate_rows,
    sum(all_copies - 1)::BIGINT AS repeated_answers,
    sum(if({{has_score_gap}}, all_copies, 0))::BIGINT AS score_gap_rows
FROM answers
GROUP BY ALL
