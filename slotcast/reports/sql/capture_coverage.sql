-- uses: timetable_events, occupancy
WITH placed AS (
    SELECT recorder_id, lower(trim(name, $blank)) AS room FROM recorders
), past AS (
    SELECT *, lower(trim(room_id, $blank)) AS room FROM timetable_events
    WHERE finish_utc > start_utc AND finish_utc <= TIMESTAMP '2024-04-09 08:00:00'
), judged AS (
    SELECT coalesce(upper(rtrim(dept_id, ' ')), '') AS dept_id,
           date_trunc('week', start_time)::date AS week_start,
           room IN (SELECT room FROM placed) AS equipped,
           EXISTS (
               SELECT 1 FROM occupancy s JOIN placed p USING (recorder_id)
               WHERE p.room = e.room AND state = 'Complete'
                 AND coalesce(status_message, '') NOT LIKE 'Failed%'
                 AND 2 * epoch(least(s.end_utc, e.finish_utc) - greatest(s.start_utc, e.start_utc))
                     >= epoch(e.finish_utc - e.start_utc)) AS recorded
    FROM past e
)
SELECT dept_id, week_start, count(*) AS n_events, count(*) FILTER (equipped) AS n_equipped,
       count(*) FILTER (recorded) AS n_recorded, n_recorded / n_events AS coverage
FROM judged
GROUP BY dept_id, week_start
