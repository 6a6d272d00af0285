WITH listed AS (
    SELECT 'Name' AS sort_by, recorder_id, name, state,
           row_number() OVER (ORDER BY lower(name), recorder_id) AS position
    FROM recorders
    UNION ALL
    SELECT 'State', recorder_id, name, state, row_number() OVER (ORDER BY list_position(
        ['Stopped', 'Previewing', 'Recording', 'Paused', 'Faulted', 'Disconnected', 'Blocked'],
        state), recorder_id)
    FROM recorders
)
SELECT *, (position - 1) // 25 AS page_number, count(*) OVER (PARTITION BY sort_by) AS total,
       (total + 24) // 25 AS total_pages
FROM listed
