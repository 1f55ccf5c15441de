SELECT * EXCLUDE (column_name) FROM ({{category_chi_square_screen}}) WHERE column_name = 'company_size'
