-- uses: timed_calls
WITH created AS (
    SELECT * FROM timed_calls
    WHERE op = 'create_note' AND target_id IS NOT NULL
    QUALIFY call_id = min(call_id) OVER (PARTITION BY target_id)
), edited AS (
    SELECT *, coalesce((
        SELECT list(e.text ORDER BY e.call_id) FROM calls e
        WHERE e.op = 'edit_note' AND e.target_id = n.target_id AND e.call_id > n.call_id), [])
            AS edits
    FROM created n
)
SELECT target_id AS note_id, session_id, caller_id AS creator_id, channel,
       list_prepend(text, edits)[-1] AS text, offset_s, len(edits) AS n_edits,
       (SELECT last(v.flag ORDER BY v.call_id) FROM calls v
        WHERE v.op = 'set_notes_public' AND v.session_id = n.session_id
          AND v.caller_id = n.caller_id) IS TRUE AS is_public
FROM edited n
WHERE NOT EXISTS (
    SELECT 1 FROM calls d
    WHERE d.op = 'delete_note' AND d.target_id = n.target_id AND d.call_id > n.call_id)
