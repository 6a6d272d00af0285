-- uses: known_slots, slot_lists
SELECT set_id, slot_id, coalesce(module_ids, 'Module TBC') AS module_ids
FROM known_slots LEFT JOIN slot_lists USING (set_id, slot_id)
