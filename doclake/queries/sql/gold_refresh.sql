WITH old AS (
    SELECT c.document_id, count(*) AS chunks, count(indexed_ts) AS embedded
    FROM served_chunks c LEFT JOIN current_vectors USING (chunk_id)
    GROUP BY ALL
), changed AS (
    SELECT document_id, count(chunk_id) AS new_chunks
    FROM current_files
    ANTI JOIN bronze_history USING (document_id, checksum)
    LEFT JOIN gold_build USING (document_id)
    GROUP BY ALL
)
SELECT document_id,
       CASE WHEN chunks IS NULL THEN 'added' WHEN new_chunks IS NOT NULL THEN 'replaced'
            WHEN line_no IS NULL THEN 'removed' ELSE 'kept' END AS outcome,
       coalesce(chunks, 0) AS chunks_before,
       if(outcome = 'kept', chunks, coalesce(new_chunks, 0)) AS chunks_after,
       if(outcome = 'kept', 0, coalesce(embedded, 0)) AS vectors_dropped
FROM old FULL JOIN changed USING (document_id) LEFT JOIN current_manifest USING (document_id)
