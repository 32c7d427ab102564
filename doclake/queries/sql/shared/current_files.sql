SELECT document_id, file_name, checksum, text
FROM current_manifest JOIN decoded_files USING (file_name)
WHERE text IS NOT NULL
