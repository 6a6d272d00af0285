-- Each edit once.
SELECT DISTINCT upper(rtrim(set_id, ' ')) AS set_id, slot_id, change_key, changed_on,
       upper(rtrim(change_data_type, ' ')) AS change_data_type
FROM slot_changes
