SELECT s.*, if(s.query_id IS NULL, 'curated', coalesce(r.strategy, 'unknown')) AS strategy
FROM (SELECT DISTINCT * FROM eval_samples) s
LEFT JOIN logged_requests r USING (query_id)
