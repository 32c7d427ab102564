WITH pairs AS (
    SELECT document_id, c.file_name AS new_file, arg_max(m.file_name, line_no) AS old_file
    FROM manifest_rows m JOIN decoded_files f USING (file_name) JOIN current_files c USING (document_id)
    WHERE f.text IS NOT NULL AND m.file_name <> c.file_name
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, section_title ORDER BY section_order)::INT AS occurrence
    FROM file_sections
)
SELECT document_id, section_title, occurrence,
       CASE WHEN o.section_order IS NULL THEN 'added' WHEN n.section_order IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.section_order AS old_order, n.section_order AS new_order
FROM (SELECT * FROM pairs JOIN numbered ON file_name = old_file) o
FULL JOIN (SELECT * FROM pairs JOIN numbered ON file_name = new_file) n
    USING (document_id, section_title, occurrence)
WHERE o.section_text IS DISTINCT FROM n.section_text
