SELECT r.query_id, r.feedback_rating AS previous_rating,
       coalesce(last(e.feedback_rating ORDER BY e.feedback_ts, feedback_id), r.feedback_rating) AS feedback_rating,
       max(e.feedback_ts) AS feedback_ts, count(DISTINCT feedback_id) AS accepted_events
FROM logged_requests r
LEFT JOIN feedback_events e
    ON e.query_id = r.query_id AND principal = requester_principal AND e.feedback_rating BETWEEN 1 AND 5
GROUP BY r.query_id, r.feedback_rating
