-- Each event of the feed as last exported.
SELECT *, lower(trim(room_id, $blank)) AS room
FROM event_feed
WHERE slot_id IS NOT NULL
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY set_id, slot_id, start_time)
