SELECT document_id, checksum, page_number, page_text,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS extraction_ts
FROM landed_versions JOIN extract_pages USING (file_name)
