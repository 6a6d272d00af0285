-- uses: latest_feed_events
WITH aliases AS (
    SELECT 1 AS way, recorder_id, unnest(lookup_rooms) AS alias FROM recorders
    UNION ALL SELECT 2, recorder_id, external_id FROM recorders
    UNION ALL SELECT 3, recorder_id, name FROM recorders
), found AS (
    SELECT lower(trim(alias, $blank)) AS room, way, list(DISTINCT recorder_id) AS ids
    FROM aliases
    GROUP BY room, way
    QUALIFY way = min(way) OVER (PARTITION BY room)
)
SELECT set_id, slot_id, start_time, room_id, ['lookup', 'external_id', 'name'][way] AS matched_by,
       coalesce(len(ids), 0) AS n_candidates,
       CASE WHEN room_id IS NULL THEN 'invalid_event'
            WHEN ids IS NULL THEN 'no_recorder'
            WHEN len(ids) = 1 THEN 'matched'
            ELSE 'ambiguous_recorder' END AS status,
       if(len(ids) = 1, ids[1], NULL) AS recorder_id
FROM latest_feed_events LEFT JOIN found USING (room)
