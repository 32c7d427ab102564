WITH decided AS (
    SELECT *, CASE WHEN principal IS NULL THEN 'unknown_principal'
                   WHEN list_contains(roles, requester_role) IS NOT TRUE THEN 'role_not_held'
                   WHEN requester_role IN ('analyst', 'llm_app')
                        AND list_contains(units, business_unit) IS NOT TRUE THEN 'unit_not_granted'
                   ELSE 'allowed' END AS decision
    FROM pending_questions LEFT JOIN principal_rights ON principal = requester_principal
)
SELECT query_id, decision, list_filter($LEVELS, lambda level, i:
           decision = 'allowed' AND i <= list_position($LEVELS, sensitivity_level)
           AND CASE requester_role WHEN 'compliance_officer' THEN i >= 2 WHEN 'analyst' THEN i <= 2
                    WHEN 'llm_app' THEN i <= 3 ELSE true END) AS allowed_levels
FROM decided
