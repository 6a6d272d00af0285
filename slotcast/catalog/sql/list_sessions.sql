-- uses: calls
WITH matches AS (
    SELECT call_id, s.session_id, listing, listing.increasing IS NOT FALSE AS up,
           if(listing.sort_by = 'Name', lower(name), NULL) AS by_text,
           CASE listing.sort_by
               WHEN 'Date' THEN epoch_us(s.start_utc)
               WHEN 'Duration' THEN duration_s
               WHEN 'State' THEN list_position(
                   ['Created', 'Scheduled', 'Recording', 'Broadcasting', 'Processing', 'Complete'],
                   state)
               WHEN 'Relevance' THEN length(name)
                   + if(starts_with(lower(name), lower(text)), 0, 1e10)
           END AS by_number
    FROM calls c, sessions s
    WHERE op = 'list_sessions'
      AND listing.sort_by IN ('Name', 'Date', 'Duration', 'State', 'Relevance')
      AND listing.page_size > 0
      AND (c.start_utc IS NULL OR s.start_utc >= c.start_utc)
      AND (c.end_utc IS NULL OR s.start_utc <= c.end_utc)
      AND (c.folder_id IS NULL OR s.folder_id = c.folder_id)
      AND (target_id IS NULL OR list_contains(recorder_ids, target_id))
      AND (coalesce(len(states), 0) = 0 OR list_contains(states, state))
      AND (text IS NULL OR contains(lower(name), lower(text)))
)
SELECT call_id, session_id,
       row_number() OVER (PARTITION BY call_id ORDER BY
           if(up, by_text, NULL), if(up, NULL, by_text) DESC NULLS LAST,
           if(up, by_number, -by_number), session_id) AS position,
       count(*) OVER (PARTITION BY call_id) AS total
FROM matches
QUALIFY (position - 1) // listing.page_size = listing.page_number
