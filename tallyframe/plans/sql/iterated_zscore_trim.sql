WITH RECURSIVE kept(round_no, value) AS (
    SELECT 1, ai_investment_per_employee FROM ({{clean_responses}})
    UNION ALL
    SELECT round_no + 1, value
    FROM (
        SELECT *, bool_or(is_far) OVER () AS any_far
        FROM (SELECT *, abs(value - avg(value) OVER ()) > 3 * nullif(stddev_samp(value) OVER (), 0) AS is_far FROM kept)
    )
    WHERE any_far AND NOT is_far
)
SELECT round_no, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    coalesce(n - lead(n) OVER (ORDER BY round_no), 0) AS removed
FROM kept
GROUP BY round_no
