-- The true values of what approx_session_audience estimates.
-- uses: members
WITH grantees AS (
    SELECT session_id, principal_id, kind
    FROM (SELECT session_id, unnest(list_concat(
              s.viewer_ids, f.creator_ids, if(inherit_viewer_access, f.viewer_ids, [])))
                  AS principal_id
          FROM sessions s LEFT JOIN folders f USING (folder_id))
    JOIN access_principals USING (principal_id)
)
SELECT session_id, count(DISTINCT principal_id) AS n_grantees,
       count(DISTINCT if(kind = 'user', principal_id, user_id)) AS audience
FROM sessions LEFT JOIN grantees USING (session_id) LEFT JOIN members ON group_id = principal_id
GROUP BY session_id
