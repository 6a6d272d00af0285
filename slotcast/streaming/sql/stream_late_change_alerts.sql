-- uses: timetable_events, distinct_changes, named_recorders
SELECT set_id, slot_id, start_time, recorder_id, count(*) AS n_changes,
       min(changed_on) AS first_change, max(changed_on) AS last_change
FROM timetable_events
JOIN named_recorders ON room = lower(trim(room_id, $blank))
JOIN distinct_changes USING (set_id, slot_id)
WHERE n_recorders = 1 AND start_time BETWEEN changed_on AND changed_on + INTERVAL 24 HOUR
GROUP BY ALL
