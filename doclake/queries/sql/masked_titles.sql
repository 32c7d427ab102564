SELECT caller_role, document_id, doc_type, owner_org, business_unit, sensitivity_level,
       if(is_seen, doc_title, '[MASKED_TITLE]') AS doc_title_masked,
       if(is_seen, NULL, 'TITLE_REDACTED_BY_POLICY') AS masking_reason
FROM (
    SELECT *, caller_role IN ('admin', 'compliance_officer') OR sensitivity_level IN ('public', 'internal')
              AS is_seen
    FROM current_files JOIN normalize_metadata USING (document_id) JOIN file_summaries USING (file_name),
         unnest(['admin', 'compliance_officer', 'analyst', 'llm_app']) AS r(caller_role)
)
