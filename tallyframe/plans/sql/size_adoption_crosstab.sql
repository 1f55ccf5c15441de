SELECT level AS company_size, high_adoption, observed, expected
FROM ({{category_crosstabs}})
WHERE column_name = 'company_size'
