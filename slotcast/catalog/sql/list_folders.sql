WITH counted AS (
    SELECT *, (SELECT count(*) FROM folders c WHERE c.parent_id = f.folder_id) AS n_children,
           (SELECT count(*) FROM sessions s WHERE s.folder_id = f.folder_id) AS n_sessions
    FROM folders f
), listed AS (
    SELECT 'Name' AS listing, *,
           row_number() OVER (PARTITION BY parent_id ORDER BY lower(name), folder_id) AS position
    FROM counted
    UNION ALL
    SELECT 'Sessions', *, row_number() OVER (PARTITION BY parent_id ORDER BY -n_sessions, folder_id)
    FROM counted WHERE is_public
    UNION ALL
    SELECT 'Relevance', *, row_number() OVER (
        PARTITION BY parent_id ORDER BY lower(name) NOT LIKE 'archive%', length(name), folder_id)
    FROM counted WHERE lower(name) LIKE '%archive%'
)
SELECT listing, folder_id, parent_id, position, (position - 1) // 25 AS page_number,
       count(*) OVER (PARTITION BY listing, parent_id) AS total, n_children, n_sessions
FROM listed
