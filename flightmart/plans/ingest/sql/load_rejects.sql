SELECT source_file, line_no, reason, line_text FROM data_lines WHERE layout = 'csv' AND reason IS NOT NULL
