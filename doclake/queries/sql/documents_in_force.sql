SELECT regulatory_domain, month_start,
       count(*) FILTER (month_start BETWEEN effective_date AND expiration_date) AS in_force,
       count(*) FILTER (effective_date BETWEEN month_start AND last_day(month_start)) AS starting,
       count(*) FILTER (expiration_date BETWEEN month_start AND last_day(month_start)) AS expiring
FROM normalize_metadata,
     (SELECT (DATE '2024-01-01' + to_months(step::INT))::DATE AS month_start FROM range(24) r(step))
WHERE regulatory_domain IS NOT NULL AND effective_date <= expiration_date
GROUP BY ALL
