SELECT line_no, document_id, len(failed_rules) = 0 AS is_valid, failed_rules
FROM (
    SELECT line_no, document_id, [name FOR name IN [
        if(trim(document_id, $SPACES) <> '', NULL, 'id_present'),
        if(text IS NOT NULL, NULL, 'file_readable'),
        if(trim(text, $SPACES) <> '', NULL, 'text_present'),
        if(list_contains($LEVELS, lower(trim(sensitivity_level, $SPACES))), NULL, 'level_known'),
        if(effective_day <= expiration_day, NULL, 'dates_ordered')
    ] IF name IS NOT NULL] AS failed_rules
    FROM dated_manifest LEFT JOIN decoded_files USING (file_name)
)
