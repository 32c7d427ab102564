WITH series AS (
    SELECT *, lag(eval_sample_id) OVER runs AS previous_sample_id, lag(actual_citations) OVER runs AS earlier
    FROM (SELECT DISTINCT * FROM eval_samples WHERE query_id IS NULL AND question_text IS NOT NULL)
    WINDOW runs AS (PARTITION BY question_text ORDER BY created_ts, eval_sample_id)
)
SELECT eval_sample_id, previous_sample_id, question_text, created_ts,
       list_sort(list(DISTINCT id)) AS lost_citations
FROM series, unnest(expected_citations) AS u(id)
WHERE list_contains(earlier, id) AND list_contains(actual_citations, id) IS NOT TRUE
GROUP BY ALL
