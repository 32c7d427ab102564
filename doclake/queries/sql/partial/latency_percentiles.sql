SELECT strategy, date_trunc('month', query_date)::DATE AS month_start, count(*) AS request_count
FROM logged_requests
WHERE latency IS NOT NULL
GROUP BY ALL
