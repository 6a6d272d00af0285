-- The events that take time, with their room and department as keys.
-- uses: timetable_events
SELECT * REPLACE (coalesce(upper(rtrim(dept_id, ' ')), '') AS dept_id),
       nullif(lower(trim(room_id, $blank)), '') AS room
FROM timetable_events
WHERE duration > 0
