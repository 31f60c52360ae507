SELECT file_name, line_no, reason, n_fields, line_text FROM all_lines WHERE reason IS NOT NULL
