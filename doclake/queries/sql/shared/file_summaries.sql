WITH joined AS (
    SELECT file_name, count(*) AS page_count, string_agg(page_text, chr(10) ORDER BY page_number) AS body
    FROM extract_pages
    GROUP BY file_name
), sectioned AS (
    SELECT file_name, count(*) AS section_count, count(*) FILTER (section_text = '') AS empty_sections
    FROM file_sections
    GROUP BY file_name
)
SELECT file_name, checksum, coalesce(line[:255], file_name) AS doc_title,
       CASE WHEN text IS NULL THEN NULL
            WHEN list_has_any(string_split(lower(body), ' '), ['el', 'la', 'de', 'y', 'para']) THEN 'es'
            ELSE 'en' END AS doc_language,
       if(text IS NULL, 'failure', 'success') AS extraction_status,
       coalesce(page_count, 0) AS page_count, coalesce(length(body), 0) AS char_count,
       coalesce(section_count, 0) AS section_count, coalesce(empty_sections, 0) AS empty_sections
FROM decoded_files
LEFT JOIN joined USING (file_name)
LEFT JOIN sectioned USING (file_name)
LEFT JOIN (SELECT file_name, line FROM file_lines WHERE line_number = 1) USING (file_name)
