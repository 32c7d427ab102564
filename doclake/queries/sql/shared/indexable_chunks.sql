SELECT chunk_id, c.document_id, business_unit, sensitivity_level, index_status, vector_norm, indexed_ts
FROM served_chunks c JOIN current_vectors USING (chunk_id)
WHERE embedding_model = 'emb-v2' AND is_sound AND len(embedding_vector) = 64
  AND index_status IN ('ready', 'pending')
