-- How many recorders bear each name, and which if only one.
SELECT lower(trim(name, $blank)) AS room, count(*) AS n_recorders,
       if(count(*) = 1, min(recorder_id), NULL) AS recorder_id
FROM recorders
GROUP BY room
