-- uses: lessons, named_recorders
SELECT (3 - bit_count(grouping(set_id, dept_id, class_id)))::int AS level, set_id, dept_id,
       class_id,
       count(*) AS n_events, sum(duration)::bigint AS minutes, count(DISTINCT l.room) AS n_rooms,
       sum(if(n_recorders = 1, duration, 0))::bigint AS recordable_minutes
FROM (SELECT * REPLACE (upper(rtrim(class_id, ' ')) AS class_id) FROM lessons) l
LEFT JOIN named_recorders r ON r.room = lower(trim(room_id, $blank))
GROUP BY ROLLUP (set_id, dept_id, class_id)
HAVING n_events > 0
