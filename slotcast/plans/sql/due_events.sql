-- uses: timetable_events
SELECT * FROM timetable_events
WHERE start_utc BETWEEN TIMESTAMP '2024-04-09 08:00:00' AND TIMESTAMP '2024-04-10 08:00:00'
