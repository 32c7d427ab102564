WITH asked AS (
    SELECT lower(array_to_string(regexp_extract_all(question_text, $TERM), ' ')) AS question_key
    FROM logged_requests
    WHERE question_key <> ''
), covered AS (
    SELECT lower(array_to_string(regexp_extract_all(question_text, $TERM), ' ')) AS question_key
    FROM eval_samples
    WHERE query_id IS NULL AND question_key <> ''
)
SELECT question_key, count(*) AS ask_count, question_key IN (SELECT question_key FROM covered) AS is_curated
FROM asked
GROUP BY question_key
HAVING count(*) * 1000 >= (SELECT count(*) FROM asked)
