-- uses: stored_grants, access_commands
WITH deciding AS (
    SELECT * FROM access_commands
    WHERE role IN ('Creator', 'Viewer')
    QUALIFY call_id = max(call_id) OVER (PARTITION BY resource_type, resource_id, principal_id,
        role)
)
SELECT resource_type, resource_id, principal_id, role, call_id AS last_call_id
FROM stored_grants FULL JOIN deciding USING (resource_type, resource_id, principal_id, role)
WHERE coalesce(is_grant, true)
  AND principal_id IN (SELECT p.principal_id FROM access_principals p)
  AND if(resource_type = 'folder', resource_id IN (SELECT folder_id FROM folders),
         resource_id IN (SELECT session_id FROM sessions))
