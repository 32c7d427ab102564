SELECT query_id, count(hit_rank)::INT AS citation_count,
       concat('[', string_agg(json_object(
           'marker', printf('CIT-%02d', hit_rank), 'label', citation_label, 'document_id', document_id,
           'chunk_id', chunk_id, 'page', try_cast(regexp_extract(citation_label, 'p\.(\d{1,9})\z', 1) AS INT)
       ), ',' ORDER BY hit_rank) FILTER (hit_rank IS NOT NULL), ']') AS citation_payload
FROM pending_questions LEFT JOIN topk_cosine USING (query_id)
GROUP BY query_id
