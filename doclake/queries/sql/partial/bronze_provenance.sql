SELECT document_id, b.source_system, source_path AS source_uri, ingest_ts AS ingestion_ts, b.file_name,
       CASE file_extension WHEN 'txt' THEN 'text/plain' WHEN 'md' THEN 'text/markdown'
            WHEN 'html' THEN 'text/html' WHEN 'pdf' THEN 'application/pdf'
            ELSE 'application/octet-stream' END AS mime_type,
       file_size_bytes, checksum AS content_sha256, content_path AS storage_path, sensitivity_level,
       business_unit
FROM first_landings b
LEFT JOIN (
    SELECT * FROM manifest_rows QUALIFY line_no = min(line_no) OVER (PARTITION BY document_id)
) USING (document_id)
