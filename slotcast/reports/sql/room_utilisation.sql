-- uses: lessons
WITH minutes AS (
    SELECT room, unnest(range(start_time, finish_time, INTERVAL 1 MINUTE)) AS instant
    FROM lessons WHERE room IS NOT NULL
)
SELECT room, date_trunc('week', instant)::date AS week_start, count(*) AS booked_minutes,
       count(DISTINCT instant) AS occupied_minutes, occupied_minutes / 2700 AS utilisation
FROM minutes
WHERE isodow(instant) <= 5 AND hour(instant) BETWEEN 9 AND 17
GROUP BY room, week_start
