-- uses: timetable_events
WITH bookings AS (
    SELECT session_id, name[:-23] AS label,
           try_strptime(name[-19:], '%d/%m/%Y %H:%M:%S') AS booked_start
    FROM sessions
    WHERE state = 'Scheduled' AND name[-22:] = strftime(booked_start, ' - %d/%m/%Y %H:%M:%S')
), nearest AS (
    SELECT session_id, booked_start,
           first(start_time ORDER BY abs(epoch(start_time - booked_start)), start_time) AS new_start
    FROM bookings
    LEFT JOIN timetable_events
      ON concat(module_ids, ' - ', room_id) = label
     AND abs(epoch(start_time - booked_start)) <= 72 * 3600
    GROUP BY ALL
)
SELECT session_id, booked_start, if(new_start IS NULL, 'cancel', 'move') AS action, new_start
FROM nearest
WHERE new_start IS DISTINCT FROM booked_start
