WITH matches AS (
    SELECT *, coalesce(first_name || ' ' || last_name, first_name, last_name) AS full_name
    FROM access_principals
    WHERE kind = 'user' AND (user_key ILIKE '%an%' OR email ILIKE '%an%' OR full_name ILIKE '%an%')
), keyed AS (
    SELECT unnest(['UserKey', 'Email', 'FullName', 'Role']) AS sort_by, principal_id AS user_id,
           full_name,
           unnest([lower(user_key), lower(email), lower(full_name),
                   list_position(['None', 'Videographer', 'Admin'], system_role)::text]) AS sort_key
    FROM matches
)
SELECT sort_by, user_id, full_name,
       row_number() OVER (PARTITION BY sort_by ORDER BY sort_key, user_id) AS position,
       (position - 1) // 25 AS page_number, count(*) OVER (PARTITION BY sort_by) AS total
FROM keyed
