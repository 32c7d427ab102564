WITH RECURSIVE walks(principal, group_name, path) AS (
    SELECT principal, member_of, [principal] FROM user_entitlements WHERE member_of <> principal
    UNION
    SELECT w.principal, e.member_of, list_append(path, group_name)
    FROM walks w JOIN user_entitlements e ON e.principal = w.group_name
    WHERE e.member_of <> group_name AND NOT list_contains(path, e.member_of)
)
SELECT principal, group_name, min(len(path))::INT AS depth, group_name IN $ROLES AS is_role
FROM walks
GROUP BY ALL
