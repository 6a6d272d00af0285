-- uses: folder_ancestry
SELECT ancestor_id AS folder_id, count(DISTINCT a.folder_id) AS n_folders,
       count(session_id) AS n_sessions, sum(if(duration_s > 0, duration_s, 0)) AS total_s,
       max(start_utc) AS latest_start
FROM folder_ancestry a LEFT JOIN sessions USING (folder_id)
GROUP BY ancestor_id
