-- Each user with each existing group that it belongs to.
SELECT group_id, user_id
FROM (SELECT principal_id AS user_id, unnest(list_distinct(group_ids)) AS group_id
      FROM access_principals WHERE kind = 'user')
WHERE group_id IN (SELECT principal_id FROM access_principals WHERE kind = 'group')
