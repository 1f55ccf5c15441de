SELECT industry, survey_year, quarter, count(*) AS row_count, count(DISTINCT company_id) AS companies,
    avg(high_adoption::INT) AS rate, avg(ai_maturity_score) AS mean_maturity,
    max(rate) OVER (PARTITION BY industry ORDER BY period RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_rate
FROM ({{panel_rows}})
WHERE industry IS NOT NULL
GROUP BY industry, survey_year, quarter, period
