WITH days AS (
    SELECT query_date, strategy, count(*) AS request_count, avg((chunks_retrieved = 0)::INT) AS empty_share,
           avg(latency) AS mean_latency_ms,
           list(latency ORDER BY latency NULLS LAST)[(95 * count(latency) + 99) // 100] AS p95_latency_ms,
           avg(feedback_rating) FILTER (feedback_rating BETWEEN 1 AND 5) AS mean_rating
    FROM logged_requests
    GROUP BY query_date, strategy
)
SELECT *, request_count - lag(request_count) OVER earlier AS count_change,
       p95_latency_ms - lag(p95_latency_ms) OVER earlier AS p95_change,
       lag(mean_rating) OVER earlier AS previous_rating
FROM days
WINDOW earlier AS (PARTITION BY strategy ORDER BY query_date)
