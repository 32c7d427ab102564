SELECT DISTINCT *, coalesce(retrieval_strategy, 'unknown') AS strategy,
       (query_ts AT TIME ZONE 'UTC')::DATE AS query_date,
       date_trunc('week', query_date)::DATE AS week_start,
       list_position($LEVELS, sensitivity_level) AS level_rank,
       CASE WHEN latency_ms >= 0 THEN latency_ms END AS latency,
       coalesce(len(retrieved_chunk_ids), 0) AS chunks_retrieved
FROM query_log
