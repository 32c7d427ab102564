SELECT c.document_id, count(*) AS chunk_count
FROM served_chunks c JOIN current_vectors USING (chunk_id)
WHERE embedding_model = 'emb-v2' AND is_sound AND len(embedding_vector) = 64
GROUP BY ALL
