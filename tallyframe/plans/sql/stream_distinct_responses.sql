SELECT DISTINCT * EXCLUDE (response_id) FROM ({{raw_responses}})
