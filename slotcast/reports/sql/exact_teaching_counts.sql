-- The true values of what approx_teaching_counts estimates.
SELECT (2 - bit_count(grouping(set_id, dept_id)))::int AS level, set_id, dept_id,
       count(*) AS n_rows,
       count(DISTINCT nullif(lower(trim(lecturer_id, $blank)), '')) AS lecturers,
       count(DISTINCT nullif(lower(trim(module_id, $blank)), '')) AS modules,
       count(DISTINCT nullif(lower(trim(room_id, $blank)), '')) AS rooms
FROM (SELECT * REPLACE (coalesce(upper(rtrim(set_id, ' ')), '') AS set_id,
                        coalesce(upper(rtrim(dept_id, ' ')), '') AS dept_id)
      FROM timetable)
GROUP BY ROLLUP (set_id, dept_id)
HAVING n_rows > 0
