WITH asked AS (
    SELECT DISTINCT query_id, lower(unnest(regexp_extract_all(question_text, $TERM))) AS term
    FROM pending_questions
)
SELECT query_id, k, chunk_id, sensitivity_level, round(sum(weight), 6) AS score
FROM asked JOIN term_weights USING (term) JOIN question_candidates USING (query_id, chunk_id)
GROUP BY ALL
