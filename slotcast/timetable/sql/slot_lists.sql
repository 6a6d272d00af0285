-- The module and lecturer lists of every slot that has entries.
WITH items AS (
    SELECT upper(rtrim(set_id, ' ')) AS set_id, slot_id, slot_total > 1 AS multi,
           unnest(['Module TBC', 'Lecturer TBC']) AS missing,
           unnest([module_id, lecturer_id]) AS item
    FROM timetable
    WHERE set_id IS NOT NULL AND slot_id IS NOT NULL
), lists AS (
    SELECT set_id, slot_id, missing,
           coalesce(left(CASE
               WHEN bool_or(multi) THEN
                   string_agg(rtrim(item, ' '), ', ' ORDER BY lower(rtrim(item, ' ')), item)
                       FILTER (multi)
               WHEN count(item) = count(*) THEN first(item ORDER BY lower(rtrim(item, ' ')), item)
           END, 200), missing) AS text
    FROM items
    GROUP BY set_id, slot_id, missing
)
SELECT set_id, slot_id,
       max(text) FILTER (missing = 'Module TBC') AS module_ids,
       max(text) FILTER (missing = 'Lecturer TBC') AS lecturer_ids
FROM lists
GROUP BY set_id, slot_id
