SELECT clean.*,
    if(isnan(readiness_index), NULL, readiness_index) AS readiness_index,
    if(isnan(income_per_head_usd), NULL, income_per_head_usd) AS income_per_head_usd,
    policy_stance,
    if(isnan(COLUMNS('^benchmark_.*')), NULL, COLUMNS('^benchmark_.*')),
    country_index.country IS NOT NULL AS country_matched,
    industry_benchmarks.industry IS NOT NULL AS industry_matched
FROM ({{clean_responses}}) AS clean
LEFT JOIN country_index ON clean.country = country_index.country
LEFT JOIN industry_benchmarks ON clean.industry = industry_benchmarks.industry
