WITH rooms AS (
    SELECT lower(trim(room_id, $blank)) AS room, count(*) AS n_entries
    FROM timetable WHERE room <> '' GROUP BY room
), named AS (
    SELECT recorder_id, lower(trim(name, $blank)) AS text FROM recorders WHERE text <> ''
), slips AS (
    SELECT room, recorder_id
    FROM (FROM rooms ANTI JOIN named ON text = room), (FROM named ANTI JOIN rooms ON text = room)
    WHERE abs(length(room) - length(text)) <= 1 AND list_bool_or([
        left(room, n) = left(text, n)
            AND (room[n + 2:] IN (text[n + 1:], text[n + 2:]) OR room[n + 1:] = text[n + 2:])
        FOR n IN range(length(room) + 1)])
), listed AS (
    SELECT *,
           coalesce((SELECT list(recorder_id ORDER BY recorder_id) FROM named WHERE text = room),
               [])
               AS recorder_ids,
           coalesce((SELECT list(recorder_id ORDER BY recorder_id) FROM slips s
               WHERE s.room = r.room),
                    []) AS suggestions
    FROM rooms r
)
SELECT room, n_entries,
       ['no_recorder', 'matched', 'ambiguous_recorder'][least(len(recorder_ids), 2) + 1] AS status,
       recorder_ids, suggestions
FROM listed
