SELECT principal AS caller, a.*
FROM doc_analytics a
JOIN normalize_metadata m USING (document_id)
JOIN principal_rights ON
    (list_contains(roles, 'compliance_officer') OR list_contains(units, business_unit))
    AND (list_contains(roles, 'compliance_officer') AND list_position($LEVELS, sensitivity_level) >= 2
         OR list_contains(roles, 'analyst') AND list_position($LEVELS, sensitivity_level) <= 2)
WHERE principal IN ('svc-assistant', 'u00001@corp.example', 'u00002@corp.example', 'u00005@corp.example',
                    'u00007@corp.example', 'visitor@guest.example')
