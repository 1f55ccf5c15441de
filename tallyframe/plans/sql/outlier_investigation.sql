SELECT count(*) AS clean_rows,
    count(*) FILTER (revenue_flag) AS revenue_flagged, count(*) FILTER (employees_flag) AS employees_flagged,
    count(*) FILTER (investment_flag) AS investment_flagged, count(*) FILTER (any_flag) AS any_flagged,
    (SELECT count(*) FROM ({{zscore_outlier_rows}})) AS zscore_flagged
FROM ({{iqr_outlier_flags}})
