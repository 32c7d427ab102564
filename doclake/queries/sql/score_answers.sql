WITH answers AS (
    SELECT DISTINCT eval_sample_id, actual_answer,
           [actual_citations[try_cast(n AS INT)]
            FOR n IN regexp_extract_all(coalesce(actual_answer, ''), '\[CIT-(\d\d+)\]', 1)] AS cited,
           list_distinct([lower(t) FOR t IN regexp_extract_all(
               regexp_replace(coalesce(actual_answer, ''), '\[CIT-\d\d+\]', ' ', 'g'), $TERM)]) AS actual,
           list_distinct([lower(t) FOR t IN regexp_extract_all(
               regexp_replace(coalesce(expected_answer, ''), '\[CIT-\d\d+\]', ' ', 'g'), $TERM)]) AS expected
    FROM eval_samples
), evidence AS (
    SELECT eval_sample_id, count(*) AS resolved, flatten(list(terms)) AS known
    FROM (SELECT eval_sample_id, unnest(cited) AS chunk_id FROM answers) JOIN served_chunks USING (chunk_id)
    GROUP BY eval_sample_id
)
SELECT eval_sample_id,
       len(list_intersect(actual, coalesce(known, []))) / greatest(len(actual), 1) AS groundedness,
       len(list_intersect(actual, expected)) / greatest(len(list_distinct(actual || expected)), 1) AS relevance,
       if(if(len(cited) = 0, actual_answer ILIKE '%insufficient evidence%', resolved = len(cited)), 1, 0)::DOUBLE
           AS compliance
FROM answers LEFT JOIN evidence USING (eval_sample_id)
