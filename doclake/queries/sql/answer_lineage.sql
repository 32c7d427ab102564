WITH uses AS (
    SELECT query_id, query_ts, query_date, document_id, count(DISTINCT chunk_id)::INT AS chunk_count
    FROM logged_hits JOIN logged_requests USING (query_id) JOIN served_chunks USING (chunk_id)
    GROUP BY ALL
)
SELECT query_id, document_id, chunk_count,
       arg_max(v.checksum, v.version_no) FILTER (valid_from <= query_ts) AS checksum,
       max(v.version_no) FILTER (valid_from <= query_ts) AS version_no,
       coalesce(bool_or(valid_from > query_ts), false) AS superseded_since,
       coalesce(expiration_day < query_date, false) AS was_expired
FROM uses LEFT JOIN version_history v USING (document_id) LEFT JOIN current_manifest USING (document_id)
GROUP BY ALL
