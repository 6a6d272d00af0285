-- uses: import_outcomes
WITH requested AS (
    SELECT * FROM import_outcomes WHERE status IN ('scheduled', 'conflict')
), uncut_lists AS (
    SELECT upper(rtrim(set_id, ' ')) AS set_id, slot_id, CASE
        WHEN bool_or(slot_total > 1) THEN string_agg(lecturer_id, ', ') FILTER (slot_total > 1)
        WHEN count(lecturer_id) = count(*)
            THEN first(lecturer_id ORDER BY lower(rtrim(lecturer_id, ' ')), lecturer_id)
    END AS lecturers
    FROM timetable
    GROUP BY 1, 2
), teachers AS (
    SELECT DISTINCT folder_key, 'example.edu//' || lower(trim(item, $blank)) AS user_key
    FROM requested JOIN uncut_lists USING (set_id, slot_id), unnest(split(lecturers, ',')) i(item)
    WHERE lower(trim(item, $blank)) NOT IN ('', 'lecturer tbc')
), users AS (
    SELECT principal_id, lower(trim(user_key, $blank)) AS user_key
    FROM access_principals WHERE kind = 'user'
), named_folders AS (
    SELECT lower(trim(name, $blank)) AS folder_key, creator_ids FROM folders
), creators AS (
    SELECT folder_key, user_key
    FROM (SELECT folder_key, unnest(creator_ids) AS principal_id FROM named_folders)
    JOIN users USING (principal_id)
)
SELECT DISTINCT 'create_folder' AS action, folder_key
FROM requested ANTI JOIN named_folders USING (folder_key)
UNION ALL BY NAME
SELECT DISTINCT 'create_user' AS action, user_key FROM teachers ANTI JOIN users USING (user_key)
UNION ALL BY NAME
SELECT 'grant_creator' AS action, * FROM teachers ANTI JOIN creators USING (folder_key, user_key)
UNION ALL BY NAME
SELECT 'book' AS action, folder_key, recorder_id, start_utc, end_utc,
       concat_ws(' - ', module_ids, room_id, strftime(start_time, '%d/%m/%Y %H:%M:%S')) AS name
FROM requested WHERE status = 'scheduled'
