WITH resources AS (
    SELECT 'folder' AS resource_type, folder_id AS resource_id, creator_ids, viewer_ids, is_public,
           false AS public_by_folder
    FROM folders
    UNION ALL
    SELECT 'session', session_id, f.creator_ids,
           list_concat(s.viewer_ids, if(inherit_viewer_access, f.viewer_ids, [])), s.is_public,
           (inherit_viewer_access AND f.is_public) IS TRUE
    FROM sessions s LEFT JOIN folders f USING (folder_id)
), lists AS (
    SELECT resource_type, resource_id, role || kind AS name, list(DISTINCT id ORDER BY id) AS ids
    FROM (SELECT *, 'creator_' AS role, unnest(creator_ids) AS id FROM resources
          UNION ALL SELECT *, 'viewer_', unnest(viewer_ids) FROM resources)
    JOIN access_principals ON principal_id = id
    GROUP BY ALL
)
SELECT resource_type, resource_id,
       coalesce(any_value(ids) FILTER (name = 'creator_user'), []) AS creator_users,
       coalesce(any_value(ids) FILTER (name = 'creator_group'), []) AS creator_groups,
       coalesce(any_value(ids) FILTER (name = 'viewer_user'), []) AS viewer_users,
       coalesce(any_value(ids) FILTER (name = 'viewer_group'), []) AS viewer_groups,
       is_public, public_by_folder
FROM resources LEFT JOIN lists USING (resource_type, resource_id)
GROUP BY ALL
