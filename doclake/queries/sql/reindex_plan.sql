SELECT chunk_id, c.document_id,
       CASE WHEN indexed_ts IS NULL THEN 'missing'
            WHEN embedding_model IS DISTINCT FROM 'emb-v2' THEN 'other_model'
            WHEN index_status IS DISTINCT FROM 'ready' THEN 'not_ready'
            WHEN embedding_dim IS DISTINCT FROM 64 OR NOT is_sound OR len(embedding_vector) <> 64
                THEN 'bad_vector'
            WHEN indexed_ts < gold_created_ts THEN 'stale' END AS reason,
       embedding_model, indexed_ts
FROM served_chunks c LEFT JOIN current_vectors USING (chunk_id)
WHERE reason IS NOT NULL
