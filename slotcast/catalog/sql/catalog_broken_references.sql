WITH pointers(reference, owner_id, missing_id, target) AS (
    SELECT 'folders.parent_id', folder_id, parent_id, 'folder' FROM folders
    UNION SELECT 'folders.creator_ids', folder_id, unnest(creator_ids), 'principal' FROM folders
    UNION SELECT 'folders.viewer_ids', folder_id, unnest(viewer_ids), 'principal' FROM folders
    UNION SELECT 'sessions.folder_id', session_id, folder_id, 'folder' FROM sessions
    UNION SELECT 'sessions.recorder_ids', session_id, unnest(recorder_ids), 'recorder' FROM sessions
    UNION SELECT 'sessions.creator_id', session_id, creator_id, 'user' FROM sessions
    UNION SELECT 'sessions.viewer_ids', session_id, unnest(viewer_ids), 'principal' FROM sessions
    UNION
    SELECT 'access_principals.group_ids', principal_id, unnest(group_ids), 'group'
    FROM access_principals
), things(missing_id, target) AS (
    SELECT folder_id, 'folder' FROM folders
    UNION SELECT recorder_id, 'recorder' FROM recorders
    UNION SELECT principal_id, unnest(['principal', kind]) FROM access_principals
)
SELECT reference, owner_id, missing_id
FROM pointers ANTI JOIN things USING (missing_id, target)
WHERE missing_id IS NOT NULL
