SELECT document_id, count(DISTINCT query_id) AS request_count,
       count(DISTINCT requester_principal) AS requester_count, max(query_ts) AS last_retrieved_ts,
       count(DISTINCT chunk_id) AS chunk_count, count(*) FILTER (query_id IS NULL) AS unused_chunks,
       rank() OVER (ORDER BY count(DISTINCT query_id) DESC) AS usage_rank
FROM served_chunks LEFT JOIN logged_hits USING (chunk_id) LEFT JOIN logged_requests USING (query_id)
GROUP BY document_id
