-- The distinct logins of each slot.
SELECT DISTINCT upper(rtrim(set_id, ' ')) AS set_id, slot_id,
       lower(trim(lecturer_id, $blank)) AS login
FROM timetable
WHERE login <> ''
