SELECT file_name, section_order, section_id, section_title, section_text FROM file_sections
