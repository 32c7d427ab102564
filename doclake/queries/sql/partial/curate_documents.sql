SELECT document_id, trim(regexp_replace(doc_title, '^\x{FEFF}?#*', ''), $SPACES) AS doc_title, doc_type,
       doc_language AS language_code, n.effective_date, version_label, owner_org, q.extraction_status,
       page_count, char_count, n.sensitivity_level, n.business_unit, quality_score
FROM current_manifest
JOIN quality_expectations USING (line_no, document_id)
JOIN normalize_metadata n USING (document_id)
JOIN file_summaries USING (file_name)
JOIN version_labels USING (file_name)
JOIN extraction_quality q USING (file_name)
WHERE is_valid
