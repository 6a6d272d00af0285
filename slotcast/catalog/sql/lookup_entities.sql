-- uses: calls
WITH asked AS (
    SELECT DISTINCT call_id, op, field, lower(value) AS wanted
    FROM calls, unnest(ids) v(value)
    WHERE op IN ('get_recorders', 'get_folders', 'get_sessions', 'get_principals')
      AND value IS NOT NULL
), entities AS (
    SELECT 'get_recorders' AS op, recorder_id AS entity_id, name AS entity_name,
           unnest(['recorder_id', 'external_id']) AS field,
           lower(unnest([recorder_id, external_id])) AS wanted
    FROM recorders
    UNION ALL
    SELECT 'get_folders', folder_id, name, unnest(['folder_id', 'external_id']),
           lower(unnest([folder_id, external_id]))
    FROM folders
    UNION ALL
    SELECT 'get_sessions', session_id, name, unnest(['session_id', 'external_id']),
           lower(unnest([session_id, external_id]))
    FROM sessions
    UNION ALL
    SELECT 'get_principals', principal_id, coalesce(user_key, group_name),
           unnest(['principal_id', 'external_id', 'user_key', 'group_name']),
           lower(unnest([principal_id, external_id, user_key, group_name]))
    FROM access_principals
)
SELECT call_id, wanted, entity_id, entity_name
FROM asked LEFT JOIN entities USING (op, field, wanted)
