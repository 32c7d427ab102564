SELECT strategy, count(*) AS sample_count,
       count(*) FILTER (review_status = 'pending') AS pending_count,
       count(*) FILTER (review_status = 'approved') AS approved_count,
       count(*) FILTER (review_status = 'rejected') AS rejected_count,
       count(*) FILTER (review_status = 'manual-escalation') AS escalated_count,
       avg(groundedness_score) FILTER (groundedness_score BETWEEN 0 AND 1) AS mean_groundedness,
       avg(relevance_score) FILTER (relevance_score BETWEEN 0 AND 1) AS mean_relevance,
       avg(compliance_score) FILTER (compliance_score BETWEEN 0 AND 1) AS mean_compliance
FROM strategy_samples
GROUP BY strategy
