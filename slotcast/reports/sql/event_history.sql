-- uses: feed_sightings
WITH marked AS (
    SELECT *, (room_id, duration, module_ids, lecturer_ids)
              IS DISTINCT FROM lag((room_id, duration, module_ids, lecturer_ids))
              OVER (PARTITION BY set_id, slot_id, start_time ORDER BY as_of_utc) AS is_new
    FROM feed_sightings
), numbered AS (
    SELECT *, sum(is_new::int)
              OVER (PARTITION BY set_id, slot_id, start_time ORDER BY as_of_utc)::int AS version
    FROM marked
)
SELECT set_id, slot_id, start_time, version, room_id, duration, module_ids, lecturer_ids,
       min(as_of_utc) AS valid_from,
       lead(min(as_of_utc)) OVER (PARTITION BY set_id, slot_id, start_time ORDER BY version)
           AS valid_to,
       count(*) AS n_snapshots
FROM numbered
GROUP BY set_id, slot_id, start_time, version, room_id, duration, module_ids, lecturer_ids
