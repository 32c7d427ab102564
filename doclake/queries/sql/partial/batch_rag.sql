SELECT query_id, requester_principal, decision,
       if(retrieval_strategy IN ('hybrid', 'vector_index'), retrieval_strategy, 'cosine_sql') AS retrieval_strategy,
       coalesce(top_k, 5) AS top_k
FROM pending_questions JOIN authorize_requests USING (query_id)
