-- uses: lessons, slot_logins
SELECT login, date_trunc('week', start_time)::date AS week_start, count(*) AS n_events,
       sum(duration)::bigint AS minutes, sum(duration / n_logins) AS shared_minutes,
       sum(sum(duration)) OVER (PARTITION BY login ORDER BY week_start)::bigint AS running_minutes
FROM lessons
JOIN (SELECT *, count(*) OVER (PARTITION BY set_id, slot_id) AS n_logins FROM slot_logins)
  USING (set_id, slot_id)
GROUP BY login, week_start
