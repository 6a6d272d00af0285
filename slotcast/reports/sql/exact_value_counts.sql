-- The true counts from which approx_catch_all_values picks the largest.
SELECT column_name, lower(trim(text, $blank)) AS value,
       sum(count(*)) OVER (PARTITION BY column_name)::bigint AS n_values, count(*) AS n_rows
FROM (SELECT unnest(['room_id', 'lecturer_id', 'module_id']) AS column_name,
             unnest([room_id, lecturer_id, module_id]) AS text
      FROM timetable)
WHERE value <> ''
GROUP BY column_name, value
