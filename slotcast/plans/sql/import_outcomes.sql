-- What becomes of each due event. Each booking leads to the first request that starts after it.
-- uses: due_events, named_recorders, occupancy
WITH RECURSIVE resolved AS (
    SELECT set_id, slot_id, start_time, start_utc, finish_utc - INTERVAL 1 MINUTE AS end_utc,
           room_id, module_ids, lower(trim(lecturer_ids, $blank)) AS folder_key, recorder_id,
           n_recorders
    FROM due_events LEFT JOIN named_recorders ON room = lower(trim(room_id, $blank))
), screened AS MATERIALIZED (
    SELECT *, CASE
        WHEN room_id IS NULL OR end_utc IS NULL OR end_utc <= start_utc THEN 'invalid_event'
        WHEN n_recorders IS NULL THEN 'no_recorder'
        WHEN n_recorders > 1 THEN 'ambiguous_recorder'
        WHEN (SELECT count(*) FROM folders WHERE lower(trim(name, $blank)) = folder_key) > 1
            THEN 'ambiguous_folder'
        WHEN EXISTS (
            SELECT 1 FROM occupancy s
            WHERE s.recorder_id = e.recorder_id AND s.start_utc < e.end_utc
              AND e.start_utc < s.end_utc) THEN 'conflict'
    END AS refusal
    FROM resolved e
), requests AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY start_utc, set_id, slot_id, start_time) AS turn
    FROM screened WHERE refusal IS NULL
), successors AS MATERIALIZED (
    SELECT turn, (
        SELECT min(later.turn) FROM requests later
        WHERE later.recorder_id = r.recorder_id AND later.start_utc >= r.end_utc) AS next_turn
    FROM requests r
), booked AS (
    SELECT min(turn) AS turn FROM requests GROUP BY recorder_id
    UNION ALL
    SELECT next_turn FROM booked JOIN successors USING (turn)
)
SELECT e.* EXCLUDE (refusal, n_recorders),
       coalesce(e.refusal, if(b.turn IS NULL, 'conflict', 'scheduled')) AS status,
       CASE WHEN status = 'conflict' THEN if(e.refusal IS NULL, 'event', 'session') END
           AS blocked_by,
       CASE WHEN status = 'scheduled' THEN
           md5(to_json(['session', set_id, slot_id::text, start_time::text]))::uuid::text
       END AS session_id
FROM screened e
LEFT JOIN (FROM requests SEMI JOIN booked USING (turn)) b USING (set_id, slot_id, start_time)
