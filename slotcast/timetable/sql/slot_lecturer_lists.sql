-- uses: known_slots, slot_lists
SELECT set_id, slot_id, coalesce(lecturer_ids, 'Lecturer TBC') AS lecturer_ids
FROM known_slots LEFT JOIN slot_lists USING (set_id, slot_id)
