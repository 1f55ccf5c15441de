SELECT line_id, file_name, line_no, line, reason, bad_column FROM ({{checked_lines}}) WHERE reason IS NOT NULL
