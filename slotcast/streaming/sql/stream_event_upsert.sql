SELECT set_id, slot_id, start_time, feed_id, room_id, duration, finish_time, module_ids,
       lecturer_ids,
       min(as_of_utc) OVER event AS first_seen, max(as_of_utc) OVER event AS last_seen,
       count(*) OVER event AS n_rows
FROM event_feed
WHERE slot_id IS NOT NULL
WINDOW event AS (PARTITION BY set_id, slot_id, start_time)
QUALIFY row_number() OVER (event ORDER BY as_of_utc DESC, feed_id DESC) = 1
