WITH clean AS ({{clean_responses}}),
cells AS (
    SELECT industry, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        ai_adoption_rate, ai_maturity_score, productivity_change_percent
    ))
),
compared AS (
    SELECT *,
        CASE measure
            WHEN 'ai_adoption_rate' THEN benchmark_adoption_rate
            WHEN 'ai_maturity_score' THEN benchmark_maturity_score
            ELSE benchmark_productivity_change
        END AS published,
        if(isnan(published), NULL, published) AS benchmark
    FROM cells LEFT JOIN industry_benchmarks USING (industry)
    WHERE industry IS NOT NULL
)
SELECT industry, measure, count(value) AS n, avg(value) AS mean, benchmark, avg((value > benchmark)::INT) AS share_above
FROM compared
GROUP BY industry, measure, benchmark
