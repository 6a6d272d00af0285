-- uses: feed_sightings
WITH pairs AS (
    SELECT lag(as_of_utc) OVER (ORDER BY as_of_utc) AS earlier, as_of_utc AS later
    FROM (SELECT DISTINCT as_of_utc FROM event_feed)
), compared AS (
    SELECT later AS as_of_utc, set_id, slot_id, start_time,
           if(o.feed_id IS NULL, 'added', if(n.feed_id IS NULL, 'cancelled', 'changed')) AS change,
           if(change <> 'changed', [], list_where(
               ['duration', 'lecturer_ids', 'module_ids', 'room_id'],
               [o.duration IS DISTINCT FROM n.duration,
                   o.lecturer_ids IS DISTINCT FROM n.lecturer_ids,
                o.module_ids IS DISTINCT FROM n.module_ids, o.room_id IS DISTINCT FROM n.room_id]))
               AS changed_columns,
           o.room_id AS old_room_id, n.room_id AS new_room_id
    FROM (FROM feed_sightings JOIN pairs ON as_of_utc = earlier) o
    FULL JOIN (FROM feed_sightings JOIN pairs ON as_of_utc = later) n
      USING (earlier, later, set_id, slot_id, start_time)
    WHERE start_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC'
          BETWEEN later - INTERVAL 6 HOUR AND earlier + INTERVAL 36 HOUR
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
