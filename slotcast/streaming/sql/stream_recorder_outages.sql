-- uses: recorder_pages_ingest
WITH sightings AS (
    SELECT recorder_id, fetched_utc,
           bool_or(state IN ('Faulted', 'Disconnected', 'Blocked')) IS TRUE AS is_down
    FROM recorder_pages_ingest
    WHERE recorder_id IS NOT NULL
    GROUP BY ALL
), down AS (
    SELECT *, (
        SELECT min(u.fetched_utc) FROM sightings u
        WHERE u.recorder_id = d.recorder_id AND NOT u.is_down AND u.fetched_utc > d.fetched_utc)
        AS recovered_at
    FROM sightings d
    WHERE is_down
)
SELECT recorder_id, min(fetched_utc) AS down_from, max(fetched_utc) AS last_down, recovered_at,
       count(*) AS n_polls
FROM down
GROUP BY recorder_id, recovered_at
