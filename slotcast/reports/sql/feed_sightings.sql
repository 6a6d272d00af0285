-- Each event once for every snapshot that holds it.
SELECT * FROM event_feed
WHERE slot_id IS NOT NULL
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY as_of_utc, set_id, slot_id, start_time)
