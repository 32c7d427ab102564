WITH contexts AS (
    SELECT query_id, count(*) AS passages,
           string_agg(concat(printf(E'\n[CIT-%02d] ', hit_position), chunk_text, ' (source=', citation_label, ')'),
                      '' ORDER BY hit_position) AS context
    FROM logged_hits JOIN served_chunks USING (chunk_id)
    GROUP BY query_id
)
SELECT query_id, concat(E'Question:\n', question_text, E'\n\nContext:', context) AS prompt_text,
       coalesce(passages, 0)::INT AS passage_count
FROM logged_requests LEFT JOIN contexts USING (query_id)
