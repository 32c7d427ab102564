SELECT document_id, file_name, file_extension, file_size_bytes, source_system, checksum
FROM manifest_rows JOIN decoded_files USING (file_name)
WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY document_id, checksum ORDER BY file_name, source_system NULLS LAST
) = 1
