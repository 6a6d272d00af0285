-- uses: occupancy
WITH crowded AS (
    SELECT DISTINCT a.session_id, recorder_id, true AS is_crowded
    FROM occupancy a JOIN occupancy b USING (recorder_id)
    WHERE a.session_id <> b.session_id AND a.start_utc < b.end_utc AND b.start_utc < a.end_utc
), checked AS (
    SELECT session_id, recorder_id, start_utc, list_where(
        ['unknown_recorder', 'out_of_order', 'no_audio', 'overlap'],
        [state IS NULL,
         (state IN ('Faulted', 'Disconnected', 'Blocked')) IS TRUE,
         state IS NOT NULL
             AND list_bool_or([d.device_type = 'Audio' AND d.is_capturing FOR d IN devices])
                 IS NOT TRUE,
         is_crowded IS TRUE]) AS problems
    FROM (SELECT session_id, start_utc, unnest(list_distinct(recorder_ids)) AS recorder_id
          FROM sessions WHERE state = 'Scheduled')
    LEFT JOIN recorders USING (recorder_id)
    LEFT JOIN crowded USING (session_id, recorder_id)
)
SELECT * FROM checked WHERE len(problems) > 0
