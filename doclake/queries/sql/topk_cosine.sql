SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, chunk_id)::INT AS hit_rank,
       chunk_id, document_id, cosine AS score, chunk_text, citation_label
FROM question_candidates JOIN served_chunks USING (chunk_id, document_id)
WHERE cosine IS NOT NULL
QUALIFY hit_rank <= k
