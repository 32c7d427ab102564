SELECT eval_sample_id, query_id IS NULL AS is_curated, count(*)::INT AS expected_count,
       list(chunk_id ORDER BY chunk_id) FILTER (level_rank IS NULL) AS missing_citations
FROM (SELECT DISTINCT eval_sample_id, query_id, unnest(expected_citations) AS chunk_id FROM eval_samples)
LEFT JOIN served_chunks USING (chunk_id)
WHERE chunk_id IS NOT NULL
GROUP BY ALL
HAVING missing_citations IS NOT NULL
