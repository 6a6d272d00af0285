-- uses: distinct_changes
SELECT set_id, slot_id, change_data_type, change_key, changed_on,
       count(*) OVER (PARTITION BY set_id, slot_id, change_data_type) AS n_changes
FROM distinct_changes
WHERE set_id IS NOT NULL AND slot_id IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY set_id, slot_id, change_data_type
    ORDER BY change_key DESC NULLS LAST, changed_on DESC NULLS LAST) = 1
