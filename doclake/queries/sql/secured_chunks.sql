SELECT principal AS caller, chunk_id, document_id, chunk_text, citation_label, sensitivity_level, business_unit
FROM readable_pairs JOIN served_chunks USING (chunk_id)
WHERE principal IN ('svc-assistant', 'u00001@corp.example', 'u00002@corp.example', 'u00005@corp.example',
                    'u00007@corp.example', 'visitor@guest.example')
