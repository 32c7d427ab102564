SELECT document_id, line_number::INT AS line_number, page_number,
       coalesce(heading, 'INTRODUCTION') AS heading, line AS line_text,
       obligation_count::INT AS obligation_count
FROM current_files
JOIN file_lines USING (file_name)
LEFT JOIN (SELECT file_name, block, line AS heading FROM file_lines WHERE is_heading) USING (file_name, block)
WHERE obligation_count > 0 AND NOT is_heading
