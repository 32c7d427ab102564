SELECT chunk_id,
       CASE WHEN reason IS NULL THEN 'kept' WHEN reason = 'missing' THEN 'inserted' ELSE 'replaced' END AS outcome,
       if(reason IS NULL, 'emb-v2', 'hashed-terms-v1') AS embedding_model, 64 AS embedding_dim,
       if(reason IS NULL, v.index_status, e.index_status) AS index_status,
       if(reason IS NULL, v.indexed_ts, TIMESTAMPTZ '2024-06-30 00:00:00+00') AS indexed_ts
FROM embed_chunks e LEFT JOIN reindex_plan USING (chunk_id) LEFT JOIN current_vectors v USING (chunk_id)
