SELECT *, survey_year * 4 + list_position(['Q1', 'Q2', 'Q3', 'Q4'], quarter) AS period
FROM ({{clean_responses}})
WHERE period IS NOT NULL
