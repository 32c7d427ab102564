WITH marked AS (
    SELECT *, ingest_ts = min(ingest_ts) OVER (PARTITION BY document_id, checksum) AS opens_version,
           ingest_ts = min(ingest_ts) OVER (PARTITION BY document_id) AS opens_document
    FROM bronze_history
), runs AS (
    SELECT ingest_ts, count(*) AS rows_written, count(*) - count(document_id) AS rows_without_id,
           count(DISTINCT (document_id, checksum)) FILTER (opens_version AND document_id IS NOT NULL)
               AS new_versions,
           count(DISTINCT document_id) FILTER (opens_document) AS new_documents
    FROM marked
    GROUP BY ingest_ts
)
SELECT *, rows_written - rows_without_id - new_versions AS redundant_rows,
       sum(new_versions) OVER (ORDER BY ingest_ts)::BIGINT AS total_versions
FROM runs
