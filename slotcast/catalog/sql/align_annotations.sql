-- uses: timed_calls
SELECT call_id, session_id, op[8:] AS kind, text, offset_s,
       CASE WHEN NOT has_session THEN 'unknown_session'
            WHEN offset_s IS NULL THEN 'no_time'
            WHEN offset_s < 0 THEN 'before_start'
            WHEN offset_s > duration_s THEN 'after_end'
            ELSE 'ok' END AS status,
       CASE WHEN has_session AND offset_s IS NOT NULL THEN
           row_number() OVER (PARTITION BY session_id ORDER BY offset_s, call_id) END AS position
FROM timed_calls
