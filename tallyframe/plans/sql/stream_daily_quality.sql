SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, count(*) AS row_count,
    count(*) FILTER ({{is_invalid}}) AS invalid_rows,
    count(*) FILTER ({{has_score_gap}}) AS score_gap_rows,
    count(*) FILTER ({{has_investment_mismatch}}) AS investment_mismatches
FROM ({{raw_responses}})
GROUP BY ALL
