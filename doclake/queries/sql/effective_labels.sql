WITH marked AS (
    SELECT document_id, section_id, business_unit, sensitivity_level AS document_level,
           CASE WHEN list_contains(title_terms, 'restricted') THEN 4
                WHEN list_contains(title_terms, 'confidential') THEN 3 END AS mark,
           coalesce(mark > list_position($LEVELS, sensitivity_level), false) AS is_raised
    FROM current_files JOIN normalize_metadata USING (document_id) JOIN file_sections USING (file_name)
)
SELECT document_id, section_id, business_unit, document_level,
       if(is_raised, $LEVELS[mark], document_level) AS sensitivity_level, is_raised
FROM marked
