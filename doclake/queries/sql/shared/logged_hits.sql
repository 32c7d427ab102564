SELECT query_id, unnest(retrieved_chunk_ids) AS chunk_id,
       generate_subscripts(retrieved_chunk_ids, 1)::INT AS hit_position
FROM logged_requests
