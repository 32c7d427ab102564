SELECT principal, chunk_id
FROM principal_rights JOIN served_chunks ON
    (list_has_any(roles, ['admin', 'compliance_officer']) OR list_contains(units, business_unit))
    AND (list_contains(roles, 'admin')
         OR list_contains(roles, 'compliance_officer') AND level_rank >= 2
         OR list_contains(roles, 'analyst') AND level_rank <= 2
         OR list_contains(roles, 'llm_app') AND level_rank <= 3)
