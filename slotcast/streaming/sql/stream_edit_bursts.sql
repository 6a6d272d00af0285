-- uses: distinct_changes
WITH paused AS (
    SELECT *, changed_on - lag(changed_on)
              OVER (PARTITION BY set_id, slot_id ORDER BY changed_on) > INTERVAL 30 MINUTE AS is_new
    FROM distinct_changes
    WHERE set_id IS NOT NULL AND slot_id IS NOT NULL AND changed_on IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new)
           OVER (PARTITION BY set_id, slot_id ORDER BY changed_on) AS burst
    FROM paused
)
SELECT set_id, slot_id, min(changed_on) AS burst_start, max(changed_on) AS burst_end,
       count(*) AS n_changes, list_sort(list_distinct(list(change_data_type))) AS change_types
FROM numbered
GROUP BY set_id, slot_id, burst
