-- uses: lessons
WITH clashes AS (
    SELECT a.set_id, a.slot_id, a.start_time, room, greatest(a.start_time, b.start_time) AS begins,
           least(a.finish_time, b.finish_time) AS ends
    FROM lessons a JOIN lessons b USING (room)
    WHERE a.start_time < b.finish_time AND b.start_time < a.finish_time
      AND (a.set_id, a.slot_id, a.start_time) <> (b.set_id, b.slot_id, b.start_time)
), swept AS (
    SELECT *, max(ends) OVER (
        PARTITION BY set_id, slot_id, start_time ORDER BY begins
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM clashes
)
SELECT set_id, slot_id, start_time, room, count(*) AS n_clashes,
       sum(greatest(date_diff('minute', greatest(begins, reached), ends), 0))::bigint
           AS clash_minutes
FROM swept
GROUP BY ALL
