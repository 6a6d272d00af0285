-- uses: occupancy
WITH pieces AS (
    SELECT DISTINCT session_id, midnight::date AS day, greatest(start_utc, midnight) AS begins,
           least(end_utc, midnight + INTERVAL 1 DAY) AS ends
    FROM (SELECT *, unnest(range(start_utc::date::timestamp, end_utc, INTERVAL 1 DAY)) AS midnight
          FROM occupancy)
), peaks AS (
    SELECT day, count(*) AS peak, peak_at
    FROM (SELECT DISTINCT day, begins AS peak_at FROM pieces) JOIN pieces USING (day)
    WHERE begins <= peak_at AND peak_at < ends
    GROUP BY day, peak_at
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY peak DESC, peak_at) = 1
)
SELECT day, count(*) AS n_sessions, sum(epoch(ends - begins)) AS recorded_s, peak, peak_at
FROM pieces JOIN peaks USING (day)
GROUP BY ALL
