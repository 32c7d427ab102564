WITH reviewed AS (
    SELECT document_id, max((reviewed_ts AT TIME ZONE 'UTC')::DATE) AS last_review_date
    FROM document_reviews
    WHERE reviewed_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY document_id
)
SELECT document_id, effective_day AS effective_date, last_review_date,
       (DATE '2024-06-30' - greatest(effective_day, last_review_date))::INT AS staleness_days,
       (expiration_day - DATE '2024-06-30')::INT AS days_to_expiry,
       coalesce(days_to_expiry < 0, false) AS is_expired
FROM current_manifest LEFT JOIN reviewed USING (document_id)
