-- uses: timetable_events, distinct_changes
SELECT e.set_id, e.slot_id, start_time, count(changed_on) OVER event AS n_changes,
       changed_on, change_key, change_data_type,
       date_diff('microsecond', changed_on, start_time) // 1000000 AS notice_s,
       coalesce(notice_s <= 86400, false) AS is_late
FROM timetable_events e
LEFT JOIN distinct_changes c
  ON c.set_id = e.set_id AND c.slot_id = e.slot_id AND changed_on <= start_time
WINDOW event AS (PARTITION BY e.set_id, e.slot_id, start_time)
QUALIFY row_number() OVER (
    event ORDER BY changed_on DESC, change_key DESC NULLS LAST,
        change_data_type DESC NULLS LAST) = 1
