WITH loads AS (
    SELECT document_id, arg_max(file_name, line_no) AS file_name,
           arg_max(checksum, line_no) FILTER (modified_ts < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS earlier
    FROM manifest_rows JOIN decoded_files USING (file_name)
    WHERE document_id IS NOT NULL AND text IS NOT NULL
    GROUP BY document_id
)
SELECT document_id, file_name, checksum, page_count, section_count,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier <> checksum THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM loads JOIN file_summaries USING (file_name)
