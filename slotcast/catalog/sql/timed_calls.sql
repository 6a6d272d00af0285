-- The calls that create notes and captions, with their offset into the session.
-- uses: calls
SELECT c.* REPLACE (coalesce(offset_s, epoch(c.start_utc - s.start_utc)) AS offset_s),
       s.session_id IS NOT NULL AS has_session, duration_s
FROM calls c LEFT JOIN sessions s ON s.session_id = c.session_id
WHERE op IN ('create_note', 'create_caption')
