-- uses: folder_ancestry, stored_grants
WITH named AS (
    SELECT op, unnest(ids) AS id FROM service_calls
), lost_folders AS (
    SELECT folder_id AS id FROM folder_ancestry
    WHERE ancestor_id IN (SELECT id FROM named WHERE op = 'delete_folders')
), lost_sessions AS (
    SELECT session_id AS id FROM sessions
    WHERE session_id IN (SELECT id FROM named WHERE op = 'delete_sessions')
       OR folder_id IN (FROM lost_folders)
), lost_principals AS (
    SELECT principal_id AS id FROM access_principals
    WHERE principal_id IN (SELECT id FROM named WHERE op = 'delete_principals')
)
SELECT 'folder' AS kind, id, NULL::text AS principal_id FROM lost_folders
UNION SELECT 'session', id, NULL FROM lost_sessions
UNION SELECT 'principal', id, NULL FROM lost_principals
UNION
SELECT 'note', target_id, NULL FROM service_calls
WHERE op = 'create_note' AND target_id IS NOT NULL
  AND (session_id IN (FROM lost_sessions) OR caller_id IN (FROM lost_principals))
UNION
SELECT resource_type || '_' || lower(role), resource_id, principal_id FROM stored_grants
WHERE principal_id IN (FROM lost_principals)
   OR if(resource_type = 'folder', resource_id IN (FROM lost_folders),
         resource_id IN (FROM lost_sessions))
UNION
SELECT 'membership', group_id, principal_id
FROM (SELECT principal_id, unnest(list_distinct(group_ids)) AS group_id FROM access_principals)
WHERE group_id IN (FROM lost_principals) OR principal_id IN (FROM lost_principals)
