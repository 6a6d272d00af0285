-- uses: import_outcomes
SELECT set_id, slot_id, start_time, start_utc, end_utc, status, recorder_id, session_id
FROM import_outcomes
