SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id)::INT AS hit_rank,
       chunk_id, score
FROM keyword_scores
QUALIFY hit_rank <= k
