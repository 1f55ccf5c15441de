WITH raw AS ({{raw_responses}}), clean AS ({{clean_rows}}),
cells AS (
    SELECT 'raw' AS version, measure, value::DOUBLE AS value
    FROM raw UNPIVOT INCLUDE NULLS (value FOR measure IN (
        annual_revenue_usd_millions, num_employees, ai_investment_per_employee
    ))
    UNION ALL
    SELECT 'clean' AS version, measure, value::DOUBLE AS value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN (ai_adoption_rate, revenue_per_employee))
),
ranges AS (
    SELECT version, measure, if(measure = 'ai_adoption_rate', 20, 30) AS bins,
        coalesce(min(value) - if(min(value) = max(value), 0.5, 0), 0) AS lo,
        coalesce(max(value) + if(min(value) = max(value), 0.5, 0), 1) AS hi
    FROM cells
    GROUP BY version, measure
),
edges AS (
    SELECT *, lo + bin * ((hi - lo) / bins) AS lower_edge,
        if(bin = bins - 1, hi, lo + (bin + 1) * ((hi - lo) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges)
)
SELECT version, measure, bin, lower_edge, upper_edge,
    count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = bins - 1)) AS row_count
FROM edges JOIN cells USING (version, measure)
GROUP BY ALL
