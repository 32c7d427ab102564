SELECT coalesce(business_unit, '*') AS scope, week_start, count(*) AS request_count
FROM logged_requests
GROUP BY ALL
