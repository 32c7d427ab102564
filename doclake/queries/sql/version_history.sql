SELECT document_id, checksum, row_number() OVER versions::INT AS version_no,
       min(ingest_ts) AS valid_from, lead(min(ingest_ts)) OVER versions AS valid_to,
       valid_to IS NULL AS is_latest, count(DISTINCT ingest_ts) AS run_count
FROM bronze_history
WHERE document_id IS NOT NULL
GROUP BY document_id, checksum
WINDOW versions AS (PARTITION BY document_id ORDER BY min(ingest_ts), checksum)
