WITH previous AS (
    SELECT DISTINCT *, list_distinct(expected_citations) AS expected
    FROM eval_samples
    WHERE query_id IS NULL AND question_text IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY question_text ORDER BY created_ts DESC, eval_sample_id DESC) = 1
), asked AS (
    SELECT DISTINCT question_text, lower(unnest(regexp_extract_all(question_text, $TERM))) AS term
    FROM previous
), scored AS (
    SELECT question_text, chunk_id, round(sum(weight), 6) AS score
    FROM asked JOIN term_weights USING (term) JOIN served_chunks USING (chunk_id)
    WHERE level_rank > 0
    GROUP BY ALL
), hits AS (
    SELECT question_text, list(chunk_id ORDER BY score DESC, chunk_id)[:5] AS best FROM scored GROUP BY ALL
)
SELECT question_text, eval_sample_id AS previous_sample_id, expected_answer, expected_citations,
       coalesce(best, []) AS actual_citations, 1.0::DOUBLE AS compliance,
       len(list_intersect(expected, coalesce(best, []))) / nullif(len(expected), 0) AS recall,
       len(list_intersect(expected, coalesce(previous.actual_citations, []))) / nullif(len(expected), 0)
           AS previous_recall
FROM previous LEFT JOIN hits USING (question_text)
