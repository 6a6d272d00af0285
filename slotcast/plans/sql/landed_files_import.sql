-- uses: due_events = due_landed_events, named_recorders = polled_recorders, timetable_import
SELECT * FROM timetable_import
