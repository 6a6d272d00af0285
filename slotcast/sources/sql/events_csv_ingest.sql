WITH lines AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1)::int AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS texts
          FROM landed_files WHERE kind = 'events_csv')
), split AS (
    SELECT file_id, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){13}') AS well_formed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), 'NULL')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM lines
    WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT file_id, line_no, f, CASE
        WHEN NOT well_formed THEN 'bad_fields'
        WHEN len([n FOR n IN [f[2], f[3], f[5]] IF NOT regexp_full_match(n, '[+-]?[0-9]+')]) > 0
          OR len([n FOR n IN [f[3], f[5]] IF n IS NOT NULL AND try_cast(n AS int) IS NULL]) > 0
          OR f[2] IS NOT NULL AND try_cast(f[2] AS bigint) IS NULL THEN 'bad_number'
        WHEN len([t FOR t IN [f[4], f[6]] IF t IS DISTINCT FROM
                  strftime(try_strptime(t, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S')]) > 0
            THEN 'bad_time'
        WHEN f[1] IS NULL OR f[2] IS NULL OR f[4] IS NULL THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM split
)
SELECT file_id, line_no, status, f[1] AS set_id, f[2]::bigint AS slot_id, f[3]::int AS slot_entry,
       strptime(f[4], '%d/%m/%Y %H:%M:%S') AS start_time, f[5]::int AS duration,
       strptime(f[6], '%d/%m/%Y %H:%M:%S') AS finish_time, f[7] AS room_id, f[8] AS class_id,
       f[9] AS classification_name, f[10] AS mod_grp_code, f[11] AS module_ids, f[12] AS dept_id,
       f[13] AS lecturer_ids
FROM (SELECT * REPLACE (if(status = 'ok', f, NULL) AS f) FROM judged)
