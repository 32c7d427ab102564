SELECT document_id, doc_type, owner_org, quality_score
FROM current_files
JOIN normalize_metadata USING (document_id)
JOIN extraction_quality USING (file_name)
JOIN analyst_units USING (business_unit)
WHERE sensitivity_level IN ('public', 'internal')
