WITH RECURSIVE holders AS (
    SELECT DISTINCT document_id, checksum FROM bronze_history
    WHERE document_id IS NOT NULL AND file_size_bytes > 0
), kin(document_id, relative) AS (
    SELECT document_id, document_id FROM bronze_history WHERE document_id IS NOT NULL
    UNION
    SELECT kin.document_id, b.document_id
    FROM kin JOIN holders a ON a.document_id = kin.relative JOIN holders b USING (checksum)
)
SELECT document_id, min(relative) AS family_id, count(*) AS family_size FROM kin GROUP BY document_id
