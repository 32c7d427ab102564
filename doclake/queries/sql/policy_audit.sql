SELECT query_id, hit_position, chunk_id, requester_principal,
       CASE WHEN c.document_id IS NULL THEN 'unknown_chunk'
            WHEN r.business_unit IS NOT NULL AND r.business_unit IS DISTINCT FROM c.business_unit THEN 'other_unit'
            WHEN c.level_rank IS NULL OR r.level_rank IS NULL THEN 'unknown_level'
            WHEN c.level_rank > r.level_rank THEN 'above_ceiling' END AS violation,
       c.business_unit AS chunk_unit, c.sensitivity_level AS chunk_level
FROM logged_hits JOIN logged_requests r USING (query_id) LEFT JOIN served_chunks c USING (chunk_id)
WHERE violation IS NOT NULL
