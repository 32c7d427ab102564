WITH RECURSIVE reached(principal, group_name) AS (
    SELECT principal, member_of FROM user_entitlements WHERE member_of IS NOT NULL
    UNION
    SELECT r.principal, e.member_of
    FROM reached r JOIN user_entitlements e ON e.principal = r.group_name
    WHERE e.member_of IS NOT NULL
), rights AS (
    SELECT principal, NULL::VARCHAR AS group_name, business_unit FROM user_entitlements
    UNION ALL
    SELECT r.principal, group_name, business_unit
    FROM reached r LEFT JOIN user_entitlements e ON e.principal = r.group_name
)
SELECT principal,
       list_sort(list_distinct(list(CASE WHEN group_name IN $ROLES THEN group_name END))) AS roles,
       list_sort(list_distinct(list(business_unit))) AS units
FROM rights
GROUP BY principal
