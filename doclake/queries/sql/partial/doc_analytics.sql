WITH counts AS (
    SELECT file_name, sum(obligation_count) AS obligations,
           count(*) FILTER (obligation_count > 0 OR line[:2] IN ('- ', '* ', '• ')) AS controls
    FROM file_lines
    WHERE NOT is_heading
    GROUP BY file_name
)
SELECT document_id, doc_type, policy_domain, coalesce(controls, 0)::INT AS control_count,
       coalesce(obligations, 0)::INT AS obligation_count, staleness_days, coverage_score
FROM current_files
JOIN classify_documents USING (document_id)
JOIN document_staleness USING (document_id)
JOIN document_coverage USING (document_id)
LEFT JOIN counts USING (file_name)
