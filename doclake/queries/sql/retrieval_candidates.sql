SELECT query_id, count(chunk_id) AS candidate_count, count(cosine) AS searchable_count,
       count(DISTINCT document_id) AS document_count
FROM pending_questions LEFT JOIN question_candidates USING (query_id)
GROUP BY query_id
