-- uses: latest_feed_events, named_recorders, members
WITH taught AS (
    SELECT DISTINCT set_id, slot_id, start_time, lower(trim(item, $blank)) AS module
    FROM latest_feed_events JOIN named_recorders USING (room),
        unnest(split(module_ids, ',')) i(item)
    WHERE n_recorders = 1 AND module NOT IN ('', 'module tbc')
)
SELECT set_id, slot_id, start_time, principal_id AS group_id,
       (SELECT count(*) FROM members m WHERE m.group_id = principal_id) AS n_members
FROM taught JOIN access_principals ON lower(trim(external_id, $blank)) = module
WHERE kind = 'group'
