-- The same as named_recorders, from each site's last poll.
-- uses: recorder_pages_ingest
SELECT lower(trim(name, $blank)) AS room, count(*) AS n_recorders,
       if(count(*) = 1, min(recorder_id), NULL) AS recorder_id
FROM (FROM recorder_pages_ingest QUALIFY fetched_utc = max(fetched_utc) OVER (PARTITION BY site))
GROUP BY room
