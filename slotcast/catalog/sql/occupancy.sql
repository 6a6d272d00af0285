-- When each session holds each of its recorders.
SELECT * EXCLUDE (recorder_ids), unnest(list_distinct(recorder_ids)) AS recorder_id,
       start_utc + to_microseconds(round(duration_s * 1e6)::bigint) AS end_utc
FROM sessions
WHERE start_utc IS NOT NULL AND duration_s > 0
