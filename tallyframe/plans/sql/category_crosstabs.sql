WITH levels AS ({{high_adoption_by_category}}) SELECT * FROM ({{crosstabs}})
