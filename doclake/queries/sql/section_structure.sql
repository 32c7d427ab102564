WITH levelled AS (
    SELECT *, len(string_split(regexp_extract(section_title, '^\d+(\.\d+)*'), '.'))::INT AS section_level
    FROM file_sections
)
SELECT file_name, section_order, section_title, section_level,
       (SELECT max(p.section_order) FROM levelled p
        WHERE p.file_name = s.file_name AND p.section_order < s.section_order
          AND p.section_level < s.section_level) AS parent_order,
       coalesce([t FOR t IN ['scope', 'definitions', 'controls', 'exceptions', 'purpose', 'introduction']
                 IF list_contains(title_terms, t)][1], 'other') AS norm_section_type,
       start_page, end_page
FROM levelled s
