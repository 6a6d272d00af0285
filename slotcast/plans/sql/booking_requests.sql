-- uses: latest_feed_events, named_recorders
SELECT set_id, slot_id, start_time,
       concat_ws(' - ', module_ids, room_id, strftime(start_time, '%d/%m/%Y %H:%M:%S')) AS name,
       lecturer_ids AS folder_name, false AS is_broadcast,
       start_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS start_utc,
       finish_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' - INTERVAL 1 MINUTE AS end_utc,
       [{recorder_id: recorder_id, suppress_primary: false, suppress_secondary: false}]
           AS recorder_settings
FROM latest_feed_events JOIN named_recorders USING (room)
WHERE n_recorders = 1 AND end_utc > start_utc
