SELECT *, 'Owner' AS role_type FROM src_owners
UNION ALL
SELECT *, 'Contributor' FROM src_contributors
