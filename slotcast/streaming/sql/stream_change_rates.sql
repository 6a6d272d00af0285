-- uses: distinct_changes
SELECT date_trunc('hour', changed_on) AS window_start, set_id, change_data_type,
       count(*) AS n_changes, count(DISTINCT slot_id) AS n_slots
FROM distinct_changes
WHERE set_id IS NOT NULL AND changed_on IS NOT NULL
GROUP BY ALL
