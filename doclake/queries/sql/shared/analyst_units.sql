SELECT unnest(units) AS business_unit
FROM principal_rights
WHERE principal = 'u00001@corp.example' AND list_contains(roles, 'analyst')
