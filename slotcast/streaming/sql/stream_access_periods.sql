-- uses: access_commands
WITH switches AS (
    SELECT * FROM access_commands
    WHERE resource_id IS NOT NULL AND role IS NOT NULL
    QUALIFY is_grant <> lag(is_grant, 1, false)
        OVER (PARTITION BY resource_type, resource_id, principal_id, role ORDER BY call_id)
)
SELECT resource_type, resource_id, principal_id, role, call_id AS grant_call_id,
       called_utc AS granted_utc, caller_id AS granted_by,
       lead(call_id) OVER edge AS revoke_call_id, lead(called_utc) OVER edge AS revoked_utc
FROM switches
WINDOW edge AS (PARTITION BY resource_type, resource_id, principal_id, role ORDER BY call_id)
QUALIFY is_grant
