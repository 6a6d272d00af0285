-- uses: timetable_events
SELECT * FROM timetable_events WHERE start_utc >= TIMESTAMP '2024-01-08 00:00:00'
