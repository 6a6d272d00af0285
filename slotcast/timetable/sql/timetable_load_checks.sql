WITH distinct_rows AS (
    SELECT 'timetable' AS table_name, n, set_id IS NULL OR slot_id IS NULL AS keyless,
           (NOT regexp_full_match(start_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')) IS TRUE AS untimed
    FROM (SELECT *, count(*) AS n FROM timetable GROUP BY ALL)
    UNION ALL
    SELECT 'calendar_map', n, set_id IS NULL OR week_num IS NULL OR day_posn IS NULL, false
    FROM (SELECT *, count(*) AS n FROM calendar_map GROUP BY ALL)
    UNION ALL
    SELECT 'week_map', n, set_id IS NULL OR week_id IS NULL OR week_number IS NULL, false
    FROM (SELECT *, count(*) AS n FROM week_map GROUP BY ALL)
    UNION ALL
    SELECT 'classifications', n, set_id IS NULL OR class_id IS NULL OR type IS NULL, false
    FROM (SELECT *, count(*) AS n FROM classifications GROUP BY ALL)
    UNION ALL
    SELECT 'slot_changes', n, set_id IS NULL OR slot_id IS NULL, false
    FROM (SELECT *, count(*) AS n FROM slot_changes GROUP BY ALL)
    UNION ALL
    SELECT unnest(['timetable', 'calendar_map', 'week_map', 'classifications', 'slot_changes']),
           0, true, false
)
SELECT table_name, sum(n)::bigint AS n_rows,
       sum(if(keyless, n, 0))::bigint AS n_missing_key,
       sum(if(untimed AND NOT keyless, n, 0))::bigint AS n_bad_time,
       sum(if(untimed OR keyless, 0, n))::bigint AS n_loaded,
       sum(if(untimed OR keyless, 0, n - 1))::bigint AS n_repeated
FROM distinct_rows
GROUP BY table_name
