SELECT chunk_id, document_id,
       CASE WHEN regulatory_domain IN ('GDPR', 'SOX', 'HIPAA', 'PCI-DSS', 'ISO-27001')
            THEN regulatory_domain END AS given_domain,
       md5(document_id) < '4' AS is_holdout
FROM served_chunks LEFT JOIN normalize_metadata USING (document_id)
