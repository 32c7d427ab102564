WITH retrieved AS (
    SELECT DISTINCT query_id, chunk_id, week_start, coalesce(regulatory_domain, 'UNKNOWN') AS regulatory_domain
    FROM logged_hits
    JOIN logged_requests USING (query_id)
    JOIN served_chunks USING (chunk_id)
    LEFT JOIN normalize_metadata USING (document_id)
), grid AS (
    SELECT week_start, regulatory_domain, count(chunk_id) AS retrieval_count,
           count(chunk_id) / sum(count(chunk_id)) OVER (PARTITION BY week_start) AS week_share
    FROM (SELECT DISTINCT week_start FROM retrieved)
    CROSS JOIN (SELECT DISTINCT regulatory_domain FROM retrieved)
    LEFT JOIN retrieved USING (week_start, regulatory_domain)
    GROUP BY week_start, regulatory_domain
)
SELECT *, lag(week_share) OVER (PARTITION BY regulatory_domain ORDER BY week_start) AS previous_share,
       sum(retrieval_count) OVER (PARTITION BY regulatory_domain) / sum(retrieval_count) OVER () AS overall_share
FROM grid
