SELECT company_size, count(*) AS row_count, count(*) FILTER (high_adoption) AS high_count,
    high_count / row_count AS rate, (row_number() OVER (ORDER BY rate, company_size))::INT AS position
FROM ({{clean_responses}})
WHERE company_size IS NOT NULL
GROUP BY company_size
