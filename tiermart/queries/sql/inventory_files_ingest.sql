SELECT * EXCLUDE (line_number) FROM file_records
