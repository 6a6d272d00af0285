-- uses: named_recorders
WITH wanted AS (
    SELECT lower(trim(item, $blank)) AS login, min(trim(item, $blank)) AS spelling
    FROM event_feed JOIN named_recorders ON room = lower(trim(room_id, $blank)),
         unnest(split(lecturer_ids, ',')) i(item)
    WHERE n_recorders = 1 AND login NOT IN ('', 'lecturer tbc')
    GROUP BY login
), existing AS (
    SELECT login, 'existing' AS status, principal_id AS existing_id, user_key, email, first_name,
           last_name, email_notifications, system_role, bio
    FROM wanted JOIN access_principals ON lower(trim(user_key, $blank)) = 'example.edu//' || login
    WHERE kind = 'user'
    QUALIFY principal_id = min(principal_id) OVER (PARTITION BY login)
)
SELECT * FROM existing
UNION ALL
SELECT login, 'created', NULL, 'example.edu//' || spelling, spelling || '@example.edu', 'Foo',
       'Bar',
       false, 'None', ''
FROM wanted ANTI JOIN existing USING (login)
