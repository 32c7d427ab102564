WITH vocabulary(kind, label) AS (
    SELECT 'type', unnest(['policy', 'procedure', 'contract', 'control-narrative'])
    UNION ALL
    SELECT 'domain', unnest(['GDPR', 'SOX', 'HIPAA', 'PCI-DSS', 'ISO-27001'])
), spelled AS (
    SELECT document_id, document_type, regulatory_domain,
           lower('<' || array_to_string(regexp_extract_all(text, $TERM), '><') || '>') AS terms
    FROM current_files JOIN current_manifest USING (document_id)
), evidence AS (
    SELECT document_id, kind, label,
           lower(trim(if(kind = 'type', document_type, regulatory_domain), $SPACES)) = lower(label) AS is_stated,
           len(string_split(terms, '<' || replace(lower(label), '-', '><') || '>')) - 1 AS mentions
    FROM spelled, vocabulary
), chosen AS (
    SELECT document_id, kind, max(label) FILTER (is_stated) AS stated,
           first(label ORDER BY mentions DESC, label) FILTER (mentions > 0) AS mentioned,
           coalesce(stated, mentioned, 'other') AS choice,
           CASE WHEN stated IS NOT NULL THEN 'manifest' WHEN mentioned IS NOT NULL THEN 'text'
                ELSE 'none' END AS origin
    FROM evidence
    GROUP BY document_id, kind
)
SELECT document_id, t.choice AS doc_type, t.origin AS type_source, d.choice AS policy_domain,
       d.origin AS domain_source
FROM chosen t JOIN chosen d USING (document_id)
WHERE t.kind = 'type' AND d.kind = 'domain'
