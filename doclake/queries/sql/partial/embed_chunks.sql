SELECT chunk_id, document_id, if(len(terms) = 0, 'error', 'pending') AS index_status FROM served_chunks
