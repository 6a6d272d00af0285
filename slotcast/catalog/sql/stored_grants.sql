-- The distinct entries of all access lists.
SELECT 'folder' AS resource_type, folder_id AS resource_id,
       unnest(list_distinct(creator_ids)) AS principal_id, 'Creator' AS role
FROM folders
UNION ALL SELECT 'folder', folder_id, unnest(list_distinct(viewer_ids)), 'Viewer' FROM folders
UNION ALL SELECT 'session', session_id, unnest(list_distinct(viewer_ids)), 'Viewer' FROM sessions
