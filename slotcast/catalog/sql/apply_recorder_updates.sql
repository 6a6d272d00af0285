WITH updated AS (
    SELECT recorder_id, if(call_id IS NULL, r.external_id, text) AS external_id,
           call_id AS last_call_id
    FROM recorders r
    LEFT JOIN service_calls
      ON op = 'update_recorder' AND field = 'external_id' AND target_id = recorder_id
    QUALIFY row_number() OVER (PARTITION BY recorder_id ORDER BY call_id DESC) = 1
)
SELECT *, count(external_id) OVER (PARTITION BY lower(trim(external_id, $blank))) AS n_sharing
FROM updated
