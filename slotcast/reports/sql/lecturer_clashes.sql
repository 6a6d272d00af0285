-- uses: lessons, slot_logins
WITH taught AS (FROM lessons JOIN slot_logins USING (set_id, slot_id))
SELECT login, b.start_time::date AS clash_date, count(*) AS n_pairs,
       min(b.start_time) AS first_overlap
FROM taught a JOIN taught b USING (login)
WHERE a.start_time <= b.start_time AND b.start_time < a.finish_time
  AND (a.start_time, a.set_id, a.slot_id) < (b.start_time, b.set_id, b.slot_id)
GROUP BY ALL
