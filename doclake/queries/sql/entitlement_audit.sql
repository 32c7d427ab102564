SELECT query_id, requester_principal, requester_role, business_unit,
       CASE WHEN principal IS NULL THEN 'unknown_principal'
            WHEN list_contains(roles, requester_role) IS NOT TRUE THEN 'role_not_held'
            WHEN requester_role IN ('analyst', 'llm_app') AND list_contains(units, business_unit) IS NOT TRUE
                THEN 'unit_not_granted'
            WHEN requester_role = 'llm_app' AND level_rank > 3 OR requester_role = 'analyst' AND level_rank > 2
                THEN 'ceiling_too_high' END AS finding,
       chunks_retrieved::INT AS chunks_retrieved
FROM logged_requests LEFT JOIN principal_rights ON principal = requester_principal
WHERE finding IS NOT NULL
