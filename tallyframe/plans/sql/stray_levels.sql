SELECT column_name, level, row_count,
    first_value(level) OVER spellings AS usual_level, first_value(row_count) OVER spellings AS usual_count
FROM ({{category_levels}})
WINDOW spellings AS (PARTITION BY column_name, lower(nfc_normalize(trim(level, ' '))) ORDER BY row_count DESC, level)
QUALIFY level <> usual_level
