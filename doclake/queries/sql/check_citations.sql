WITH mentions AS (
    SELECT query_id, written, place,
           retrieved_chunk_ids[try_cast(written[6:-2] AS INT)] AS chunk_id,
           place = min(place) OVER (PARTITION BY query_id, chunk_id IS NULL, coalesce(chunk_id, written)) AS is_first
    FROM logged_requests,
         unnest(regexp_extract_all(response_text, '\[CIT-\d\d+\]')) WITH ORDINALITY AS m(written, place)
), summed AS (
    SELECT query_id, count(*) AS markers,
           list(chunk_id ORDER BY place) FILTER (is_first AND chunk_id IS NOT NULL) AS cited,
           list(written ORDER BY place) FILTER (is_first AND chunk_id IS NULL) AS unresolved
    FROM mentions
    GROUP BY query_id
)
SELECT query_id, coalesce(markers, 0)::INT AS marker_count, coalesce(cited, []) AS cited_chunk_ids,
       coalesce(unresolved, []) AS unresolved_markers,
       CASE WHEN coalesce(trim(response_text, $SPACES), '') = '' THEN 'no_answer'
            WHEN unresolved IS NOT NULL THEN 'bad_marker' WHEN markers > 0 THEN 'cited'
            WHEN response_text ILIKE '%insufficient evidence%' THEN 'abstained' ELSE 'uncited' END AS verdict
FROM logged_requests LEFT JOIN summed USING (query_id)
