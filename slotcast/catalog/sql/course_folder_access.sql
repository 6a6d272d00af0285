-- uses: provision_courses
WITH course_folders AS (
    SELECT external_id, folder_id FROM folders
    UNION
    SELECT external_id, unnest(linked_folders) FROM provision_courses
)
SELECT principal_id AS group_id, folder_id, g.external_id,
       if(f.external_id = g.external_id, 'external_id', 'link') AS found_by,
       list_contains(viewer_ids, principal_id) IS NOT TRUE AS is_new
FROM access_principals g
JOIN course_folders c ON c.external_id = g.external_id
JOIN folders f USING (folder_id)
WHERE kind = 'group' AND provider = 'coursehub'
