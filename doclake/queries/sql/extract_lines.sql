SELECT file_name, line_number::INT AS line_number, page_number, line AS line_text, is_heading
FROM file_lines
