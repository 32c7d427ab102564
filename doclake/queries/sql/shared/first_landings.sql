SELECT DISTINCT * FROM bronze_history
WHERE document_id IS NOT NULL
QUALIFY ingest_ts = min(ingest_ts) OVER (PARTITION BY document_id, checksum)
