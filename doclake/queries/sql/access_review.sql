WITH visible AS (
    SELECT principal, count(*) AS chunks, count(DISTINCT document_id) AS documents,
           count(*) FILTER (sensitivity_level = 'restricted') AS restricted
    FROM readable_pairs JOIN served_chunks USING (chunk_id)
    GROUP BY principal
)
SELECT principal, roles, units, coalesce(chunks, 0) AS visible_chunks,
       coalesce(documents, 0) AS visible_documents, coalesce(restricted, 0) AS restricted_chunks
FROM principal_rights LEFT JOIN visible USING (principal)
