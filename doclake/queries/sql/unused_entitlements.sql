WITH held AS (
    SELECT principal, 'role' AS kind, unnest(roles) AS name FROM principal_rights
    UNION ALL
    SELECT principal, 'unit', unnest(units) FROM principal_rights
), unused AS (
    SELECT * FROM held
    EXCEPT SELECT requester_principal, 'role', requester_role FROM query_log
    EXCEPT SELECT requester_principal, 'unit', business_unit FROM query_log
)
SELECT principal, coalesce(list(name ORDER BY name) FILTER (kind = 'role'), []) AS unused_roles,
       coalesce(list(name ORDER BY name) FILTER (kind = 'unit'), []) AS unused_units,
       (SELECT max(query_ts) FROM query_log WHERE requester_principal = u.principal) AS last_request_ts
FROM unused u
WHERE NOT EXISTS (SELECT 1 FROM user_entitlements WHERE member_of = u.principal)
GROUP BY principal
