-- uses: members
SELECT principal_id AS group_id, group_name, group_type, provider, is_public,
       (SELECT count(*) FROM members m WHERE m.group_id = principal_id) AS n_members,
       row_number() OVER (ORDER BY lower(group_name), principal_id) AS position,
       (position - 1) // 25 AS page_number, count(*) OVER () AS total
FROM access_principals
WHERE kind = 'group'
