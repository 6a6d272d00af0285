-- Each grant or revoke call with each grant that it names.
-- uses: calls
SELECT split(op, '_')[2] AS resource_type, target_id AS resource_id,
       unnest(list_distinct(ids)) AS principal_id, if(op LIKE '%session', 'Viewer', role) AS role,
       op LIKE 'grant%' AS is_grant, call_id, called_utc, caller_id
FROM calls
WHERE op IN ('grant_folder', 'revoke_folder', 'grant_session', 'revoke_session')
