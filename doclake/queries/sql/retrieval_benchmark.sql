WITH measured AS (
    SELECT strategy, list_distinct(expected_citations) AS expected,
           coalesce(list_distinct(actual_citations), []) AS actual,
           len(list_intersect(expected, actual)) AS found,
           list_min([list_position(actual_citations, id) FOR id IN list_distinct(expected_citations)]) AS first_hit
    FROM strategy_samples
)
SELECT strategy, count(*) AS sample_count, avg(found / greatest(len(actual), 1)) AS mean_precision,
       avg(found / len(expected)) AS mean_recall, avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank,
       avg((found > 0)::INT) AS hit_rate
FROM measured
WHERE len(expected) > 0
GROUP BY strategy
