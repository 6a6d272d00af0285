-- Each folder with itself and every folder above it.
WITH RECURSIVE ancestry AS (
    SELECT folder_id, folder_id AS ancestor_id, parent_id AS next_id FROM folders
    UNION
    SELECT a.folder_id, f.folder_id,
           f.parent_id FROM ancestry a JOIN folders f ON f.folder_id = next_id
)
SELECT * FROM ancestry
