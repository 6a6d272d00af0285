WITH seen AS (
    SELECT *, start_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS start_utc,
           CASE WHEN start_utc < as_of_utc THEN 'seen_late'
                WHEN start_utc > as_of_utc + INTERVAL 24 HOUR THEN 'seen_early' END AS miss
    FROM event_feed
    WHERE slot_id IS NOT NULL
)
SELECT set_id, slot_id, start_time, start_utc,
       if(count(DISTINCT miss) = 1, min(miss), 'between_runs') AS reason,
       min(as_of_utc) AS first_seen, max(as_of_utc) AS last_seen
FROM seen
GROUP BY ALL
HAVING count(miss) = count(*)
