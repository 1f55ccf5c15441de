WITH clean AS ({{clean_responses}}), fences AS ({{fences}}),
cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, num_employees, ai_investment_per_employee
    ))
),
capped AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN least(greatest(value, lower_fence), upper_fence) END AS moved
    FROM cells JOIN fences USING (measure)
)
SELECT measure, count(value) AS n, lower_fence, upper_fence, count(*) FILTER (moved <> value) AS capped_count,
    avg(value) AS mean_before, stddev_samp(value) AS std_before,
    avg(moved) AS mean_after, stddev_samp(moved) AS std_after
FROM capped
GROUP BY ALL
