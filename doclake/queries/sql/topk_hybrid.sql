WITH by_vector AS (
    SELECT query_id, k, chunk_id,
           row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, chunk_id)::INT AS vector_rank
    FROM question_candidates
    WHERE cosine IS NOT NULL
    QUALIFY vector_rank <= 50
), by_keyword AS (
    SELECT query_id, k, chunk_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id)::INT AS keyword_rank
    FROM keyword_scores
    QUALIFY keyword_rank <= 50
), fused AS (
    SELECT *, round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 12) AS score
    FROM by_vector FULL JOIN by_keyword USING (query_id, k, chunk_id)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id)::INT AS hit_rank,
       chunk_id, vector_rank, keyword_rank, score
FROM fused
QUALIFY hit_rank <= k
