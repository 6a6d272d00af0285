-- Every slot of the timetable or its edit log.
SELECT DISTINCT upper(rtrim(set_id, ' ')) AS set_id, slot_id
FROM (SELECT set_id, slot_id FROM timetable UNION SELECT set_id, slot_id FROM slot_changes)
WHERE set_id IS NOT NULL AND slot_id IS NOT NULL
