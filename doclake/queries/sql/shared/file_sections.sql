WITH blocks AS (
    SELECT file_name, block, max(line) FILTER (is_heading) AS heading,
           string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT is_heading) AS body,
           min(page_number) AS start_page, max(page_number) AS end_page
    FROM file_lines
    GROUP BY file_name, block
), kept AS (
    SELECT * FROM blocks QUALIFY count(body) OVER (PARTITION BY file_name ORDER BY block) > 0
), sections AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY block)::INT AS section_order,
           coalesce(heading, 'INTRODUCTION') AS section_title, coalesce(body, '') AS section_text,
           start_page, end_page
    FROM kept
    UNION ALL
    SELECT file_name, 1, 'INTRODUCTION', string_agg(page_text, chr(10) ORDER BY page_number), 1,
           max(page_number)
    FROM extract_pages ANTI JOIN kept USING (file_name)
    GROUP BY file_name
)
SELECT *, printf('sec_%03d', section_order) AS section_id,
       [lower(t) FOR t IN regexp_extract_all(section_title, $TERM)] AS title_terms
FROM sections
