-- uses: lessons, named_recorders
SELECT dept_id, room,
       row_number() OVER (PARTITION BY dept_id ORDER BY sum(duration) DESC, room)::int AS rank,
       count(*) AS n_events, sum(duration)::bigint AS minutes,
       sum(duration) / sum(sum(duration)) OVER (PARTITION BY dept_id) AS share
FROM lessons ANTI JOIN named_recorders USING (room)
WHERE room IS NOT NULL
GROUP BY dept_id, room
QUALIFY rank <= 10
