SELECT high_adoption, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ({{clean_responses}})
GROUP BY high_adoption
