SELECT file_name, line_number::INT AS line_number, page_number, line AS heading,
       (count(*) OVER (PARTITION BY file_name, block) - 1)::INT AS body_lines
FROM file_lines
QUALIFY is_heading
