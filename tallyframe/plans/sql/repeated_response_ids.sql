SELECT response_id, sum(copies)::BIGINT AS row_count, count(*) AS versions, sum(copies - 1)::BIGINT AS exact_repeats
FROM (SELECT *, count(*) AS copies FROM ({{raw_responses}}) GROUP BY ALL)
GROUP BY response_id
HAVING sum(copies) > 1
