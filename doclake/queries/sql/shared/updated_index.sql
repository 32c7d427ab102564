-- The index after a nightly update, for a manifest to which the deliveries are already appended.
SELECT chunk_id, c.document_id, false AS is_new, coalesce(new_unit, c.business_unit) AS business_unit,
       coalesce(new_level, c.sensitivity_level) AS sensitivity_level, doc_type, effective_date, embedding_model
FROM served_chunks c
JOIN gold_refresh USING (document_id)
JOIN normalize_metadata USING (document_id)
JOIN current_vectors USING (chunk_id)
LEFT JOIN relabel_chunks USING (chunk_id)
WHERE outcome = 'kept' AND is_sound AND index_status IN ('ready', 'pending') AND embedding_model IS NOT NULL
  AND chunk_id NOT IN (SELECT chunk_id FROM gold_build JOIN gold_refresh USING (document_id) WHERE outcome <> 'kept')
UNION ALL
SELECT chunk_id, document_id, true, g.business_unit, g.sensitivity_level, doc_type, effective_date, 'hashed-terms-v1'
FROM gold_build g JOIN gold_refresh USING (document_id) JOIN normalize_metadata USING (document_id)
WHERE outcome <> 'kept' AND regexp_matches(chunk_text, $TERM)
