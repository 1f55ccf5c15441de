UNPIVOT (SELECT count(COLUMNS(*)) FROM ({{raw_responses}})) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
