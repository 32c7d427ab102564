SELECT concat_ws(':', document_id, section_id,
                 row_number() OVER (PARTITION BY document_id, section_id ORDER BY chunk_index) - 1) AS chunk_id,
       document_id, section_id, chunk_index, chunk_text, token_count, start_char_offset, end_char_offset,
       concat(doc_title, ' §', section_order, ', p.', start_page) AS citation_label,
       sensitivity_level, business_unit
FROM current_files
JOIN file_summaries USING (file_name)
JOIN file_sections USING (file_name)
JOIN chunk_sections USING (file_name, section_id)
JOIN effective_labels USING (document_id, section_id)
