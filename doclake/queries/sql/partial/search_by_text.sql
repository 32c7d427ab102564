SELECT query_id, row_number() OVER (PARTITION BY query_id)::INT AS hit_rank
FROM question_candidates JOIN served_chunks USING (chunk_id) JOIN pending_questions USING (query_id)
WHERE len(terms) > 0 AND regexp_matches(question_text, $TERM)
QUALIFY hit_rank <= k
