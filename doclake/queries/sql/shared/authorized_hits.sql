-- What exact retrieval gives each pending question within the levels that it is allowed.
WITH scored AS (
    SELECT query_id, chunk_id, sensitivity_level, 'vector' AS kind, cosine AS score
    FROM question_candidates WHERE cosine IS NOT NULL
    UNION ALL
    SELECT query_id, chunk_id, sensitivity_level, 'keyword', score FROM keyword_scores
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id, kind ORDER BY score DESC, chunk_id) AS place
    FROM scored JOIN authorize_requests USING (query_id) JOIN batch_rag USING (query_id)
    WHERE list_contains(allowed_levels, sensitivity_level)
), fused AS (
    SELECT query_id, top_k, chunk_id, round(sum(1 / (60 + place)), 12) AS score
    FROM ranked
    WHERE if(retrieval_strategy = 'hybrid', place <= 50, kind = 'vector')
    GROUP BY ALL
)
SELECT query_id, list(chunk_id ORDER BY score DESC, chunk_id)[:top_k] AS chunk_ids
FROM fused
WHERE top_k > 0
GROUP BY query_id, top_k
