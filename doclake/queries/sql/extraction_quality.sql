SELECT file_name,
       CASE WHEN text IS NULL THEN 'failure' WHEN contains(text, chr(65533)) THEN 'partial'
            ELSE 'success' END AS extraction_status,
       coalesce(length(text), 0) AS text_length,
       coalesce(len(regexp_extract_all(text, '[\p{L}\p{N}$SPACE]')) / nullif(length(text), 0), 0)
           AS quality_score
FROM decoded_files
