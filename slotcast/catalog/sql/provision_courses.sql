-- uses: calls
WITH courses AS (
    SELECT external_id, first(text ORDER BY call_id) AS first_name,
           max(call_id) FILTER (op = 'set_course_folders') AS linking_call
    FROM calls
    WHERE op IN ('provision_course', 'set_course_folders') AND external_id IS NOT NULL
    GROUP BY external_id
), links AS (
    SELECT call_id AS linking_call, list(DISTINCT id ORDER BY id) AS ids
    FROM (SELECT call_id, unnest(ids) AS id FROM calls)
    WHERE id IN (SELECT folder_id FROM folders)
    GROUP BY call_id
)
SELECT external_id, if(folder_id IS NULL, 'created', 'existing') AS status,
       folder_id AS existing_id,
       if(folder_id IS NULL, first_name, name) AS name,
       if(linking_call IS NULL, NULL, coalesce(ids, [])) AS linked_folders,
       if(folder_id IS NULL,
          left(md5(to_json(['course folder', external_id]))::uuid::text, 32) || '0000',
          NULL) AS new_id
FROM courses LEFT JOIN links USING (linking_call) LEFT JOIN folders USING (external_id)
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY folder_id) = 1
