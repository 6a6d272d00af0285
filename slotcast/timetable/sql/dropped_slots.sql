WITH tested AS (
    SELECT set_id, slot_id, CASE
        WHEN slot_entry IS DISTINCT FROM 1 THEN 1
        WHEN NOT EXISTS (
            SELECT 1 FROM classifications k
            WHERE upper(rtrim(k.set_id, ' ')) = t.set_id AND upper(rtrim(k.type, ' ')) = 'TT_SLOT'
              AND upper(rtrim(k.class_id, ' ')) = upper(rtrim(t.classif, ' '))) THEN 2
        WHEN NOT EXISTS (
            SELECT 1 FROM week_map w
            WHERE upper(rtrim(w.set_id, ' ')) = t.set_id AND w.week_id = t.week_id
              AND w.week_number IS NOT NULL) THEN 3
        WHEN NOT EXISTS (
            SELECT 1 FROM week_map w JOIN calendar_map c ON c.week_num = w.week_number
            WHERE upper(rtrim(w.set_id, ' ')) = t.set_id AND upper(rtrim(c.set_id, ' ')) = t.set_id
              AND w.week_id = t.week_id AND c.day_posn = t.week_day) THEN 4
        WHEN NOT regexp_full_match(start_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 5
        ELSE 6 END AS failed_test
    FROM (SELECT * REPLACE (upper(rtrim(set_id, ' ')) AS set_id) FROM timetable) t
    WHERE set_id IS NOT NULL AND slot_id IS NOT NULL
)
SELECT set_id, slot_id,
       ['no_first_entry', 'no_class', 'no_weeks', 'no_dates', 'bad_time'][max(failed_test)]
           AS reason,
       count(*) AS n_entries
FROM tested
GROUP BY set_id, slot_id
HAVING max(failed_test) < 6
