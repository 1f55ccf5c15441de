WITH raw AS (SELECT *, NOT {{is_invalid}} AS kept FROM ({{raw_responses}})),
cells AS (
    SELECT kept, measure, value::DOUBLE AS value
    FROM raw UNPIVOT INCLUDE NULLS (value FOR measure IN (
        num_employees, annual_revenue_usd_millions, ai_adoption_rate
    ))
)
SELECT measure, min(value) AS raw_min, max(value) AS raw_max,
    min(value) FILTER (kept) AS clean_min, max(value) FILTER (kept) AS clean_max
FROM cells
GROUP BY measure
