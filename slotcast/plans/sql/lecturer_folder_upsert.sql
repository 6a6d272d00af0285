-- uses: named_recorders
WITH wanted AS (
    SELECT lower(trim(lecturer_ids, $blank)) AS folder_key, min(lecturer_ids) AS spelling
    FROM event_feed JOIN named_recorders ON room = lower(trim(room_id, $blank))
    WHERE n_recorders = 1
    GROUP BY folder_key
)
SELECT folder_key, count(folder_id) AS n_matches,
       ['created', 'existing', 'ambiguous'][least(n_matches, 2) + 1] AS status,
       if(n_matches = 1, min(folder_id), NULL) AS existing_id,
       if(n_matches = 0, spelling, NULL) AS new_name,
       if(n_matches = 0, true, NULL) AS is_public,
       if(n_matches = 0,
          left(md5(to_json(['lecturer folder', folder_key]))::uuid::text, 32) || '0000',
          NULL) AS new_id
FROM wanted LEFT JOIN folders ON lower(trim(name, $blank)) = folder_key
GROUP BY folder_key, spelling
