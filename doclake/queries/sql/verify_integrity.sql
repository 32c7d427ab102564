SELECT document_id, file_name, b.checksum, f.checksum AS current_checksum,
       CASE WHEN f.checksum IS NULL THEN 'missing' WHEN f.checksum = b.checksum THEN 'intact'
            ELSE 'changed' END AS status,
       max(ingest_ts) AS last_ingest_ts
FROM bronze_history b LEFT JOIN decoded_files f USING (file_name)
WHERE document_id IS NOT NULL
GROUP BY ALL
