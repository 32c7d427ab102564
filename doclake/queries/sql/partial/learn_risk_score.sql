SELECT document_id,
       last(assessed_risk ORDER BY reviewed_ts, review_id) FILTER (assessed_risk BETWEEN 0 AND 1)
           AS assessed_risk,
       md5(document_id) < '4' AS is_holdout
FROM current_files LEFT JOIN document_reviews USING (document_id)
GROUP BY document_id
