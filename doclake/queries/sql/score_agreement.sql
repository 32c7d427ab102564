WITH pairs AS (
    SELECT DISTINCT eval_sample_id, unnest(['groundedness', 'relevance', 'compliance']) AS score,
           unnest([groundedness_score, relevance_score, compliance_score]) AS human,
           unnest([groundedness, relevance, compliance]) AS automatic
    FROM eval_samples JOIN score_answers USING (eval_sample_id)
)
SELECT score, count(*) AS sample_count, avg(human) AS mean_human, avg(automatic) AS mean_automatic,
       avg(abs(human - automatic)) AS mean_gap,
       avg(((human >= 0.5) = (automatic >= 0.5))::INT) AS same_side_share
FROM pairs
WHERE human BETWEEN 0 AND 1
GROUP BY score
