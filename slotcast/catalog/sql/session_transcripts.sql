-- uses: timed_calls
SELECT session_id, string_agg(text, ' ' ORDER BY offset_s, call_id) AS transcript,
       count(*) AS n_captions, min(offset_s) AS first_s, max(offset_s) AS last_s,
       max(gap_s) AS longest_gap_s
FROM (SELECT *, offset_s - lag(offset_s) OVER (PARTITION BY session_id ORDER BY offset_s) AS gap_s
      FROM timed_calls
      WHERE op = 'create_caption' AND has_session AND text IS NOT NULL AND offset_s IS NOT NULL)
GROUP BY session_id
