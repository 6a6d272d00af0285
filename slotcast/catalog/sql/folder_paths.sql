-- uses: folder_ancestry
WITH RECURSIVE rooted AS (
    SELECT folder_id, folder_id AS root_id, 0 AS depth, coalesce(name, '') AS path
    FROM folders WHERE parent_id IS NULL
    UNION ALL
    SELECT f.folder_id, root_id, depth + 1, path || '/' || coalesce(name, '')
    FROM rooted r JOIN folders f ON f.parent_id = r.folder_id
), orphaned AS (
    SELECT folder_id FROM folder_ancestry WHERE next_id NOT IN (SELECT folder_id FROM folders)
)
SELECT folder_id, CASE
           WHEN root_id IS NOT NULL THEN 'rooted'
           WHEN folder_id IN (FROM orphaned) THEN 'orphaned'
           ELSE 'looped' END AS status,
       root_id, depth, path
FROM folders LEFT JOIN rooted USING (folder_id)
