-- A free period begins with the horizon or when a session ends, provided that none is running.
-- uses: occupancy
WITH beginnings AS (
    SELECT recorder_id, TIMESTAMP '2024-04-09 08:00:00' AS free_from FROM recorders
    UNION
    SELECT recorder_id, end_utc FROM occupancy SEMI JOIN recorders USING (recorder_id)
    WHERE end_utc > TIMESTAMP '2024-04-09 08:00:00'
)
SELECT b.recorder_id, free_from, least(min(start_utc), TIMESTAMP '2024-04-23 08:00:00') AS free_to,
       epoch(free_to - free_from) AS free_s
FROM beginnings b LEFT JOIN occupancy s ON s.recorder_id = b.recorder_id AND end_utc > free_from
GROUP BY b.recorder_id, free_from
HAVING free_s >= 3600
