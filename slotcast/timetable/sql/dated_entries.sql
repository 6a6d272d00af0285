-- Every distinct first entry with each of its dates and classes.
-- uses: slot_lists
WITH dated AS (
    SELECT DISTINCT t.*, c.map_date, k.class_id, k.name AS classification_name
    FROM timetable t
    JOIN week_map w
      ON upper(rtrim(w.set_id, ' ')) = upper(rtrim(t.set_id, ' ')) AND w.week_id = t.week_id
    JOIN calendar_map c
      ON upper(rtrim(c.set_id, ' ')) = upper(rtrim(t.set_id, ' '))
     AND c.week_num = w.week_number AND c.day_posn = t.week_day
    JOIN classifications k
      ON upper(rtrim(k.set_id, ' ')) = upper(rtrim(t.set_id, ' '))
     AND upper(rtrim(k.class_id, ' ')) = upper(rtrim(t.classif, ' '))
    WHERE t.slot_entry = 1 AND upper(rtrim(k.type, ' ')) = 'TT_SLOT'
), timed AS (
    SELECT * REPLACE (
        coalesce(map_date, DATE '1900-01-01') + CASE
            WHEN start_time IS NULL THEN TIME '00:00'
            WHEN regexp_full_match(start_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
                THEN try_cast(start_time AS time)
        END AS start_time)
    FROM dated
)
SELECT t.set_id, t.slot_id, slot_entry, start_time, duration,
       start_time + to_minutes(duration) AS finish_time,
       room_id, class_id, classification_name, mod_grp_code,
       coalesce(module_ids, 'Module TBC') AS module_ids, dept_id,
       coalesce(lecturer_ids, 'Lecturer TBC') AS lecturer_ids
FROM timed t
LEFT JOIN slot_lists l ON l.set_id = upper(rtrim(t.set_id, ' ')) AND l.slot_id = t.slot_id
