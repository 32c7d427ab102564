SELECT file_name,
       CASE WHEN count(line_no) = 0 THEN 'unlisted'
            WHEN file_size_bytes IS NULL THEN 'missing_file' ELSE 'matched' END AS status,
       count(line_no) AS manifest_lines, count(DISTINCT document_id) AS document_count, file_size_bytes
FROM manifest_rows FULL JOIN decoded_files USING (file_name)
WHERE file_name IS NOT NULL
GROUP BY file_name, file_size_bytes
