-- uses: timetable_events
WITH named AS (
    SELECT *, concat(module_ids, ' - ', room_id, ' - ', strftime(start_time, '%d/%m/%Y %H:%M:%S'))
               AS name
    FROM timetable_events
)
SELECT set_id, slot_id, start_time, ids[1] AS session_id, ids[2:] AS extra_sessions,
       count(*) OVER (PARTITION BY name) AS n_events_sharing
FROM named
JOIN (SELECT name, list(session_id ORDER BY session_id) AS ids FROM sessions GROUP BY name)
  USING (name)
