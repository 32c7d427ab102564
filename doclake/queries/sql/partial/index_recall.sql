SELECT query_id, count(*)::INT AS exact_hits, max(score) AS exact_best_score
FROM topk_cosine
GROUP BY query_id
