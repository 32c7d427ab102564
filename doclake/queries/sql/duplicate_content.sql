SELECT checksum, count(DISTINCT document_id) AS document_count, min(document_id) AS first_document_id,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM bronze_history
WHERE document_id IS NOT NULL
GROUP BY checksum
HAVING document_count > 1
