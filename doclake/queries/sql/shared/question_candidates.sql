SELECT q.query_id, coalesce(q.top_k, 5) AS k, c.chunk_id, c.document_id, c.sensitivity_level,
       CASE WHEN v.is_sound AND v.index_status = 'ready' AND v.embedding_model = q.embedding_model
                 AND len(v.embedding_vector) = len(q.question_vector)
                 AND len([x FOR x IN q.question_vector IF x IS NULL OR NOT isfinite(x)]) = 0
                 AND len([x FOR x IN q.question_vector IF x <> 0]) > 0
            THEN round(
                list_sum(list_transform(q.question_vector, lambda x, i: x * v.embedding_vector[i]))
                / v.vector_norm / sqrt(list_sum([x * x FOR x IN q.question_vector])), 6)
       END AS cosine
FROM served_chunks c
LEFT JOIN normalize_metadata m USING (document_id)
LEFT JOIN current_vectors v USING (chunk_id)
JOIN pending_questions q ON c.level_rank <= list_position($LEVELS, q.sensitivity_level)
    AND (q.business_unit IS NULL OR q.business_unit = c.business_unit)
    AND (q.doc_type IS NULL OR q.doc_type = m.doc_type)
    AND (q.effective_from IS NULL OR m.effective_date >= q.effective_from)
    AND (q.effective_to IS NULL OR m.effective_date <= q.effective_to)
