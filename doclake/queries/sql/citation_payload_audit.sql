WITH parsed AS (
    SELECT query_id, citation_payload, retrieved_chunk_ids,
           CASE WHEN json_valid(citation_payload) THEN citation_payload END AS payload,
           json_extract(payload, '$[*]') AS items,
           CASE WHEN json_type(payload) = 'ARRAY' AND len([e FOR e IN items IF json_type(e) = 'OBJECT']) = len(items)
                THEN items END AS entries
    FROM logged_requests
), shown AS (
    SELECT query_id, entry ->> 'label' AS label,
           retrieved_chunk_ids[try_cast(regexp_extract(entry ->> 'marker', '^CIT-(\d\d+)\z', 1) AS INT)] AS chunk_id
    FROM parsed, unnest(entries) AS u(entry)
), correct AS (
    SELECT query_id, count(*) AS right_count
    FROM shown JOIN served_chunks USING (chunk_id)
    WHERE label IS NOT DISTINCT FROM citation_label
    GROUP BY query_id
)
SELECT query_id,
       CASE WHEN citation_payload IS NULL THEN 'absent' WHEN entries IS NULL THEN 'malformed'
            WHEN len(entries) = coalesce(right_count, 0) THEN 'ok' ELSE 'mismatch' END AS status,
       len(entries)::INT AS entry_count, (len(entries) - coalesce(right_count, 0))::INT AS wrong_count
FROM parsed LEFT JOIN correct USING (query_id)
