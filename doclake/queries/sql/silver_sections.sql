SELECT document_id, checksum, section_id, section_title, section_order, section_text, start_page,
       end_page, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS extraction_ts
FROM landed_versions JOIN file_sections USING (file_name)
