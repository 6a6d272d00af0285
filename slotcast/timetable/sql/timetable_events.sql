-- uses: dated_entries
SELECT upper(rtrim(e.set_id, ' ')) AS set_id, slot_id, start_time, duration, finish_time,
       start_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS start_utc,
       finish_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS finish_utc,
       room_id, class_id, classification_name, mod_grp_code, module_ids, dept_id, lecturer_ids
FROM dated_entries e
WHERE slot_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY upper(rtrim(e.set_id, ' ')), slot_id, start_time
    ORDER BY room_id, duration, class_id, classification_name, mod_grp_code, dept_id) = 1
