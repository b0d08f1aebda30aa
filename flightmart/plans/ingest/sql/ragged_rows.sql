SELECT layout, source_file, line_no, len(fields)::INT AS field_count, line_text
FROM sound_lines
WHERE len(fields) <> 17
