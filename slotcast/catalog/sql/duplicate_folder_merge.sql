WITH signed AS (
    SELECT folder_id, coalesce(creator_ids, []) AS creators,
           array_to_string(list_sort(list_distinct(
               [nullif(lower(trim(item, $blank)), '') FOR item IN split(name, ',')])), ', ')
                   AS signature,
           (SELECT count(*) FROM sessions s WHERE s.folder_id = f.folder_id) AS n_sessions
    FROM folders f
    WHERE parent_id IS NULL
), survivors AS (
    SELECT * FROM signed
    WHERE signature <> ''
    QUALIFY row_number() OVER (PARTITION BY signature ORDER BY n_sessions DESC, folder_id) = 1
)
SELECT f.folder_id, signature, s.folder_id AS survivor_id, f.n_sessions,
       list_sort([id FOR id IN list_distinct(f.creators) IF NOT list_contains(s.creators, id)])
           AS creators_to_add
FROM signed f JOIN survivors s USING (signature)
WHERE f.folder_id <> s.folder_id
