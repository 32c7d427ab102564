WITH expectations AS (
    SELECT question_text, expected_answer, expected_citations
    FROM eval_samples
    WHERE query_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY question_text ORDER BY created_ts DESC, eval_sample_id DESC) = 1
)
SELECT query_id, question_text, expected_answer, expected_citations, response_text AS actual_answer,
       retrieved_chunk_ids AS actual_citations, 'pending' AS review_status
FROM logged_requests ANTI JOIN eval_samples USING (query_id) LEFT JOIN expectations USING (question_text)
WHERE ('0x' || md5(query_id)[:8])::BIGINT % 100 < 10
