SELECT chunk_id, document_id, c.business_unit, c.sensitivity_level, doc_type,
       c.index_status AS previous_status, 'ready' AS index_status
FROM indexable_chunks c LEFT JOIN normalize_metadata USING (document_id)
