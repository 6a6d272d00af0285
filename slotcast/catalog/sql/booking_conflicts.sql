-- uses: calls, occupancy
SELECT call_id, recorder_id, s.session_id, name AS session_name, s.start_utc AS session_start,
       s.end_utc AS session_end,
       epoch(least(r.end_utc, s.end_utc) - greatest(r.start_utc, s.start_utc)) AS overlap_s
FROM (SELECT call_id, unnest(list_distinct(ids)) AS recorder_id, start_utc, end_utc
      FROM calls WHERE op = 'schedule_recording' AND end_utc > start_utc) r
JOIN occupancy s USING (recorder_id)
WHERE r.start_utc < s.end_utc AND s.start_utc < r.end_utc
