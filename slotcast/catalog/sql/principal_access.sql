-- uses: stored_grants, members
WITH identities AS (
    SELECT principal_id AS holder, principal_id FROM access_principals
    UNION ALL SELECT user_id, group_id FROM members
)
SELECT holder AS principal_id, resource_type, resource_id, role,
       bool_or(holder = g.principal_id) AS is_direct,
       coalesce(list(g.principal_id ORDER BY g.principal_id) FILTER (holder <> g.principal_id), [])
           AS via_groups
FROM identities JOIN stored_grants g USING (principal_id)
GROUP BY holder, resource_type, resource_id, role
