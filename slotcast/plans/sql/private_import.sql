-- uses: import_outcomes, members
WITH uncut_lists AS (
    SELECT upper(rtrim(set_id, ' ')) AS set_id, slot_id, CASE
        WHEN bool_or(slot_total > 1) THEN string_agg(module_id, ', ') FILTER (slot_total > 1)
        WHEN count(module_id) = count(*)
            THEN first(module_id ORDER BY lower(rtrim(module_id, ' ')), module_id)
    END AS modules
    FROM timetable
    GROUP BY 1, 2
), taught AS (
    SELECT set_id, slot_id, lower(trim(item, $blank)) AS module
    FROM uncut_lists, unnest(split(modules, ',')) i(item)
    WHERE module NOT IN ('', 'module tbc')
), audiences AS (
    SELECT set_id, slot_id, list(DISTINCT principal_id ORDER BY principal_id) AS viewer_groups,
           count(DISTINCT user_id) AS n_viewers
    FROM taught
    JOIN access_principals ON kind = 'group' AND lower(trim(external_id, $blank)) = module
    LEFT JOIN members ON group_id = principal_id
    GROUP BY set_id, slot_id
)
SELECT set_id, slot_id, start_time, session_id, coalesce(viewer_groups, []) AS viewer_groups,
       coalesce(n_viewers, 0) AS n_viewers, is_public IS TRUE AS folder_is_public
FROM import_outcomes
LEFT JOIN audiences USING (set_id, slot_id)
LEFT JOIN folders ON lower(trim(name, $blank)) = folder_key
WHERE status = 'scheduled'
