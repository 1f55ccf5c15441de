SELECT grouping(region, industry, company_size)::INT AS summed_over, region, industry, company_size,
    count(*) AS row_count, avg(high_adoption::INT) AS rate, avg(ai_maturity_score) AS mean_maturity
FROM ({{clean_responses}})
GROUP BY CUBE (region, industry, company_size)
HAVING count(*) > 0
