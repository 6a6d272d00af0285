-- uses: current_notes
SELECT call_id, note_id,
       row_number() OVER (PARTITION BY call_id ORDER BY n.offset_s, note_id) AS position,
       count(*) OVER (PARTITION BY call_id) AS total
FROM calls c JOIN current_notes n USING (session_id)
WHERE op = 'list_notes' AND listing.page_size > 0
  AND (target_id IS NULL OR creator_id = target_id)
  AND (c.channel IS NULL OR lower(n.channel) = lower(c.channel))
  AND (c.text IS NULL OR contains(lower(n.text), lower(c.text)))
QUALIFY (position - 1) // listing.page_size = listing.page_number
