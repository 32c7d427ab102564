SELECT chunk_id, embedding_model, index_status, len(embedding_vector)::INT AS actual_dim, vector_norm,
       CASE WHEN embedding_vector IS NULL THEN 'no_vector'
            WHEN embedding_dim IS DISTINCT FROM actual_dim THEN 'wrong_length'
            WHEN NOT is_finite THEN 'not_finite' WHEN NOT is_sound THEN 'zero' ELSE 'ok' END AS verdict
FROM current_vectors
