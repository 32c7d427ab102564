SELECT document_id,
       CASE WHEN doc_type IN ('policy', 'procedure', 'contract', 'control-narrative') THEN doc_type END
           AS given_type,
       md5(document_id) < '4' AS is_holdout
FROM current_files JOIN normalize_metadata USING (document_id)
